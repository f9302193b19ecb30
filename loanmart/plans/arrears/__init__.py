"""Arrears reports: delinquent loans, overdue amounts and days past due."""
