-- uses: new_payments
SELECT *, NULL::BIGINT AS source_row_no FROM loan_payment
UNION ALL
SELECT * EXCLUDE (row_no), TIMESTAMPTZ '2025-04-01 00:00:00+00', row_no FROM new_payments
