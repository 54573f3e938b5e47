"""User comment jobs: text cleaning, term weighting, and toxicity and sentiment classification."""
