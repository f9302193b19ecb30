-- uses: daily_positions
SELECT loan_id, day AS risk_date, amount_at_risk, days_past_due
FROM daily_positions WHERE day >= DATE '2024-01-01' AND amount_at_risk > 0
