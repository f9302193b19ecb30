-- By month since a loan first stood over 90 days past due at a month end, what has come back.
-- uses: daily_positions
WITH month_ends AS (
    SELECT * FROM daily_positions WHERE day = last_day(day)
), defaults AS (
    SELECT loan_id, min(day) AS defaulted_on, arg_min(balance, day) AS owed
    FROM month_ends WHERE days_past_due > 90 GROUP BY loan_id
)
SELECT date_diff('month', defaulted_on, day)::INT AS months_since_default,
       count(*) AS defaulted_loans, count(*) FILTER (amount_at_risk = 0) AS cured_loans,
       sum(owed)::DECIMAL(25, 4) AS balance_at_default,
       sum(owed - balance)::DECIMAL(25, 4) AS recovered,
       sum(owed - balance)::DOUBLE / sum(owed)::DOUBLE AS recovery_rate
FROM month_ends JOIN defaults USING (loan_id)
WHERE day >= defaulted_on
GROUP BY 1
