"""Cleaning and temperature prediction for an observatory's star catalogue."""
