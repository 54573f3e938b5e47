"""Generic DataFrame transformations, independent of any specific business table.

Column names that start with an underscore are reserved for intermediate results.
"""
