-- Every landed row with the status that a load of all four tables gives it.
-- uses: known_parents
WITH stored AS (
    SELECT 'landed_borrowers' AS source_table, borrower_id AS row_key FROM borrower_table
    UNION ALL SELECT 'landed_loans', loan_id FROM loan_table
    UNION ALL SELECT 'landed_schedules', schedule_id FROM payment_schedule
    UNION ALL SELECT 'landed_payments', payment_id FROM loan_payment
), checked AS (
    SELECT r.*, CASE WHEN defect IS NOT NULL THEN defect
                     WHEN r.parent_id IS NOT NULL AND k.parent_id IS NULL THEN 'orphan'
                     WHEN s.row_key IS NOT NULL THEN 'exists' END AS stopped
    FROM landed_rows r
    LEFT JOIN known_parents k ON k.source_table = r.source_table AND k.parent_id = r.parent_id
    LEFT JOIN stored s ON s.source_table = r.source_table AND s.row_key = r.row_key
)
SELECT *,
       min(row_no) FILTER (stopped IS NULL) OVER (PARTITION BY source_table, row_key) AS first_no,
       coalesce(stopped, if(row_no = first_no, 'insert', 'duplicate')) AS status
FROM checked
