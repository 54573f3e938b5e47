"""Bank credit jobs: borrower data cleaning and default risk analysis."""
