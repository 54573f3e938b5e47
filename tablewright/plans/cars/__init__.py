"""Used-car marketplace jobs: cleaning scraped listings and training price models."""
