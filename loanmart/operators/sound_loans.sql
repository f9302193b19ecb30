-- The well-formed landed loans, typed.
-- uses: landed_rows
SELECT texts[2] AS loan_id, texts[1] AS borrower_id, moments[3]::DATE AS date_of_release,
       try_cast(numbers[4] AS INT) AS term, try_cast(numbers[5] AS DECIMAL(5, 2)) AS interest_rate,
       numbers[6]::DECIMAL(25, 2) AS loan_amount, numbers[7]::DECIMAL(25, 2) AS downpayment,
       texts[8] AS payment_frequency, moments[9]::DATE AS maturity_date, row_no
FROM landed_rows WHERE source_table = 'landed_loans' AND defect IS NULL
