"""A loan-portfolio warehouse on Spark: validated loads, arrears reports, risk models and streaming."""
