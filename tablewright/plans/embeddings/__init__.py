"""Nearest-neighbour search and classification on text embeddings."""
