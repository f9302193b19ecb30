-- uses: elt_from_landing
WITH opening AS (
    SELECT 'borrower_table' AS target_table, count(*) AS stored, 1 AS loaded_in FROM borrower_table
    UNION ALL SELECT 'loan_table', count(*), 1 FROM loan_table
    UNION ALL SELECT 'payment_schedule', count(*), 2 FROM payment_schedule
    UNION ALL SELECT 'loan_payment', count(*), 2 FROM loan_payment
)
SELECT run_no, target_table, if(run_no = loaded_in, row_count, 0) AS rows_inserted,
       stored + if(run_no >= loaded_in, row_count, 0) AS rows_after
FROM (SELECT *, unnest([1, 2, 3]) AS run_no FROM opening) JOIN elt_from_landing USING (target_table)
WHERE status = 'insert'
