SELECT payment_id, first(payment_id) OVER (same ORDER BY created_at NULLS LAST, payment_id)
           AS original_id,
       loan_id, date_paid, amount_paid, count(*) OVER same AS group_size
FROM loan_payment WHERE date_paid IS NOT NULL AND amount_paid > 0
WINDOW same AS (PARTITION BY loan_id, date_paid, amount_paid)
QUALIFY payment_id <> original_id
