"""Models trained on the loan portfolio: risk scores, forecasts, segments and anomalies."""
