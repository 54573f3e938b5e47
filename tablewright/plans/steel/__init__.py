"""Per-heat features and final temperature prediction for a steel plant's ladle furnace."""
