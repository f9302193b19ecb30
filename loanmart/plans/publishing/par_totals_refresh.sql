-- uses: new_payments
SELECT loan_id, count(*) FILTER (was_stored) AS pairs_before,
       (sum(expected_payment_amount) FILTER (was_stored))::DECIMAL(25, 2) AS total_before,
       count(*) AS pairs_after, sum(expected_payment_amount)::DECIMAL(25, 2) AS total_after,
       CASE WHEN pairs_before = 0 THEN 'inserted' WHEN pairs_after > pairs_before THEN 'updated'
            ELSE 'unchanged' END AS action
FROM (SELECT loan_id, date_paid, true AS was_stored FROM loan_payment
      UNION ALL SELECT loan_id, date_paid, false FROM new_payments)
JOIN loan_table USING (loan_id) JOIN payment_schedule USING (loan_id)
WHERE date_paid > expected_payment_date GROUP BY loan_id
