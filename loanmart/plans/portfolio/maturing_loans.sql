-- uses: report_day_positions
SELECT loan_id, borrower_id, maturity_date, loan_amount,
       (maturity_date - DATE '2024-12-31')::INT AS days_to_maturity, coalesce(balance, 0) AS balance
FROM loan_table LEFT JOIN report_day_positions USING (loan_id)
WHERE days_to_maturity BETWEEN 0 AND 90
