-- uses: report_day_positions
SELECT *, row_number() OVER ranked AS exposure_rank,
       exposure::DOUBLE / sum(exposure) OVER () AS book_share,
       (sum(exposure) OVER ranked)::DOUBLE / sum(exposure) OVER () AS cumulative_share
FROM (SELECT borrower_id, sum(balance)::DECIMAL(25, 4) AS exposure
      FROM loan_table JOIN report_day_positions USING (loan_id)
      WHERE borrower_id IS NOT NULL GROUP BY borrower_id HAVING exposure > 0)
WINDOW ranked AS (ORDER BY exposure DESC, borrower_id)
