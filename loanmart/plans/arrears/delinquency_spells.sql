-- Consecutive days keep the same distance from their row number.
-- uses: daily_positions
WITH behind AS (
    SELECT *, day - (row_number() OVER (PARTITION BY loan_id ORDER BY day))::INT AS run
    FROM daily_positions WHERE amount_at_risk > 0
)
SELECT loan_id, (row_number() OVER (PARTITION BY loan_id ORDER BY run))::INT AS spell_no,
       min(day) AS started_on, nullif(max(day), DATE '2024-12-31') + 1 AS cured_on,
       count(*)::INT AS spell_days, max(amount_at_risk) AS peak_amount
FROM behind GROUP BY loan_id, run
