-- The landed payments that a load of that table alone inserts.
-- uses: sound_payments
SELECT * FROM sound_payments
WHERE loan_id IN (SELECT loan_id FROM loan_table)
  AND payment_id NOT IN (SELECT payment_id FROM loan_payment)
QUALIFY row_no = min(row_no) OVER (PARTITION BY payment_id)
