-- uses: settled_instalments
SELECT borrower_id, count(*) AS due_count,
       count(settled_on) FILTER (delay = 0) AS on_time_count,
       count(settled_on) FILTER (delay > 0) AS late_count,
       count(*) FILTER (settled_on IS NULL) AS open_count,
       avg(delay) AS mean_delay, median(delay::DOUBLE) AS median_delay, max(delay) AS max_delay
FROM settled_instalments JOIN loan_table USING (loan_id)
WHERE day <= DATE '2024-12-31' AND borrower_id IS NOT NULL GROUP BY borrower_id
