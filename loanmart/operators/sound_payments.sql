-- The well-formed landed payments, typed and uncrossed.
-- uses: landed_rows
SELECT texts[2] AS payment_id, texts[1] AS loan_id,
       try_cast(numbers[4] AS DECIMAL(15, 4)) AS amount_paid, moments[3]::DATE AS date_paid, row_no
FROM landed_rows WHERE source_table = 'landed_payments' AND defect IS NULL
