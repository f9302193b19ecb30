-- The payments that count towards a loan, reversals included.
SELECT payment_id, loan_id, date_paid AS day, amount_paid AS paid
FROM loan_payment
WHERE date_paid IS NOT NULL AND amount_paid IS NOT NULL
