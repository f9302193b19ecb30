-- uses: load_statuses
WITH lines AS (
    SELECT *, unnest(['null_key', 'bad_value', 'bad_date', 'orphan', 'exists', 'duplicate',
                      'insert']) AS status
    FROM (VALUES ('landed_borrowers', 'borrower_table'), ('landed_loans', 'loan_table'),
                 ('landed_schedules', 'payment_schedule'), ('landed_payments', 'loan_payment')
         ) tables (source_table, target_table)
)
SELECT target_table, status, count(row_no) AS row_count,
       min(row_no) AS first_row_no, max(row_no) AS last_row_no,
       count(*) FILTER (status = 'insert' AND has_unreadable_date) AS dates_nulled
FROM lines LEFT JOIN load_statuses USING (source_table, status)
GROUP BY target_table, status
