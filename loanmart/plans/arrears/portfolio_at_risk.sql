-- uses: report_day_positions
WITH open_book AS (FROM report_day_positions WHERE scheduled > 0)
SELECT threshold_days, count(loan_id) AS loans_at_risk,
       coalesce(sum(balance), 0)::DECIMAL(25, 4) AS balance_at_risk,
       (SELECT coalesce(sum(balance), 0) FROM open_book)::DECIMAL(25, 4) AS total_balance,
       balance_at_risk::DOUBLE / (SELECT nullif(sum(balance), 0) FROM open_book) AS par_ratio
FROM (VALUES (0), (30), (60), (90)) t (threshold_days)
LEFT JOIN open_book ON days_past_due > threshold_days
GROUP BY threshold_days
