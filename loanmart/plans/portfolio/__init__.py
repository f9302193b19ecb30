"""Loan portfolio reports: overall, by region, by month and by borrower."""
