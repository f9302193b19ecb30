-- The well-formed landed schedule rows, typed.
-- uses: landed_rows
SELECT texts[2] AS schedule_id, texts[1] AS loan_id, moments[3]::DATE AS expected_payment_date,
       numbers[4]::DECIMAL(15, 2) AS expected_payment_amount, row_no
FROM landed_rows WHERE source_table = 'landed_schedules' AND defect IS NULL
