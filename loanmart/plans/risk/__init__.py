"""Credit risk analysis of loan delinquency and default over time."""
