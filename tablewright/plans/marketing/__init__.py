"""Marketing pipelines for a clothing retailer: mailing logs, purchases and purchase propensity."""
