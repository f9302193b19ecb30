SELECT loan_id, (date_paid - expected_payment_date)::INT AS par_days,
       (sum(expected_payment_amount) FILTER (date_paid IS NOT NULL) OVER loan)::DECIMAL(25, 2)
           AS total_amount_at_risk
FROM loan_table JOIN payment_schedule USING (loan_id) JOIN loan_payment USING (loan_id)
WHERE date_paid > expected_payment_date OR date_paid IS NULL
WINDOW loan AS (PARTITION BY loan_id)
QUALIFY count(date_paid) OVER loan > 0
ORDER BY loan_id, par_days NULLS FIRST
