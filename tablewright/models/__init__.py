"""Feature encoding and model training, comparison, explanation and promotion.

Estimators come from MLlib, except for a custom neural network for numeric and image data, which MLlib lacks.
"""
