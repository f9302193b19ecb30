-- uses: new_payments
SELECT payment_id, loan_id, amount_paid, date_paid, row_no AS source_row_no FROM new_payments
