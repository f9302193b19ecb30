-- The well-formed landed borrowers, typed.
-- uses: landed_rows
SELECT texts[1] AS borrower_id, texts[2] AS state, texts[3] AS city, texts[4] AS zip_code,
       moments[5] AS created_at, row_no
FROM landed_rows WHERE source_table = 'landed_borrowers' AND defect IS NULL
