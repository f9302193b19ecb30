-- Instalments and counted payments in one list.
-- uses: instalments, counted_payments
SELECT loan_id, day, due, 0 AS paid FROM instalments
UNION ALL
SELECT loan_id, day, 0, paid FROM counted_payments
