-- uses: late_pairs
SELECT loan_id, count(*) AS late_pairs, min(par_days) AS min_par_days,
       max(par_days) AS max_par_days,
       sum(expected_payment_amount)::DECIMAL(25, 2) AS total_amount_at_risk
FROM late_pairs GROUP BY loan_id
