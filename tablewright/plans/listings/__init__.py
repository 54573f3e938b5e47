"""Data cleaning and price driver analysis for a property site's flat listings."""
