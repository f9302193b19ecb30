-- uses: report_day_positions, loans_with_address
WITH open_parts AS (
    SELECT loan_id, DATE '2024-12-31' - day AS age,
           least(due, due_so_far - greatest(paid_to_date, 0))::DECIMAL(25, 4) AS unpaid
    FROM instalments JOIN report_day_positions USING (loan_id) WHERE day <= DATE '2024-12-31'
)
SELECT state,
       CASE WHEN age <= 30 THEN '0_30' WHEN age <= 60 THEN '31_60' WHEN age <= 90 THEN '61_90'
            WHEN age <= 180 THEN '91_180' ELSE 'over_180' END AS bucket,
       count(*) AS instalment_count, count(DISTINCT loan_id) AS loan_count,
       sum(unpaid)::DECIMAL(25, 4) AS unpaid_amount
FROM open_parts LEFT JOIN loans_with_address USING (loan_id) WHERE unpaid > 0 GROUP BY ALL
