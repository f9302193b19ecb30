-- The borrowers and loans that are stored or would be inserted, for each source that names them.
-- uses: sound_borrowers, sound_loans
WITH borrowers AS (
    SELECT borrower_id FROM borrower_table UNION SELECT borrower_id FROM sound_borrowers
), loans AS (
    SELECT loan_id FROM loan_table
    UNION
    SELECT loan_id FROM sound_loans WHERE borrower_id IS NULL OR borrower_id IN (FROM borrowers)
)
SELECT 'landed_loans' AS source_table, borrower_id AS parent_id FROM borrowers
UNION ALL SELECT 'landed_schedules', loan_id FROM loans
UNION ALL SELECT 'landed_payments', loan_id FROM loans
