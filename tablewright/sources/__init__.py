"""Readers for tables, delimited files, photos and databases, and storage for job outputs."""
