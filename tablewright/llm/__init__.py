"""Text preprocessing for language model training: filtering, deduplication, mixing, formatting and packing.

Operators take and return DataFrames. ``reports`` runs each operator on a directory of tables. Nothing else in
the library depends on this package.
"""
