-- The instalments of the second half of 2024, and whether each was still open on its due date.
-- uses: instalments, counted_payments
SELECT schedule_id, loan_id,
       (due_so_far > (SELECT coalesce(sum(paid), 0) FROM counted_payments p
                      WHERE p.loan_id = i.loan_id AND p.day <= i.day))::INT AS label
FROM instalments i
WHERE day BETWEEN DATE '2024-07-01' AND DATE '2024-12-31'
