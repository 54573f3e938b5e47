"""Patient upload validation and heart-risk model training and scoring for a clinic."""
