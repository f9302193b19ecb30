-- uses: sound_borrowers
SELECT *, NULL::BIGINT AS source_row_no FROM borrower_table
UNION ALL
SELECT * FROM sound_borrowers
WHERE borrower_id NOT IN (SELECT borrower_id FROM borrower_table)
QUALIFY row_no = min(row_no) OVER (PARTITION BY borrower_id)
