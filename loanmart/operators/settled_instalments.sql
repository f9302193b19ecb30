-- Each instalment with the first day on which it and all before it were paid.
-- uses: instalments, counted_payments
WITH paid_by AS (
    SELECT DISTINCT loan_id, day, sum(paid) OVER (PARTITION BY loan_id ORDER BY day) AS paid
    FROM counted_payments WHERE day <= DATE '2024-12-31'
)
SELECT schedule_id, i.loan_id, i.day, min(p.day) AS settled_on,
       greatest(coalesce(min(p.day), DATE '2024-12-31') - i.day, 0)::INT AS delay
FROM instalments i LEFT JOIN paid_by p ON p.loan_id = i.loan_id AND p.paid >= i.due_so_far
GROUP BY schedule_id, i.loan_id, i.day
