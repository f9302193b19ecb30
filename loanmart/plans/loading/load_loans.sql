-- uses: sound_loans
SELECT *, NULL::BIGINT AS source_row_no FROM loan_table
UNION ALL
SELECT * EXCLUDE (row_no), TIMESTAMP '2025-04-01 00:00:00', row_no FROM sound_loans
WHERE (borrower_id IS NULL OR borrower_id IN (SELECT borrower_id FROM borrower_table))
  AND loan_id NOT IN (SELECT loan_id FROM loan_table)
QUALIFY row_no = min(row_no) OVER (PARTITION BY loan_id)
