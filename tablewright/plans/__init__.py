"""Jobs for each business domain, built from the operators and models."""
