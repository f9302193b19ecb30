-- uses: ledger_entries, loans_with_address
SELECT *, paid_amount::DOUBLE / nullif(due_amount, 0) AS collection_rate,
       (sum(paid_amount) OVER w)::DOUBLE / nullif(sum(due_amount) OVER w, 0) AS cumulative_rate
FROM (SELECT state, date_trunc('month', day)::DATE AS month_start,
             sum(due)::DECIMAL(25, 4) AS due_amount, sum(paid)::DECIMAL(25, 4) AS paid_amount
      FROM ledger_entries LEFT JOIN loans_with_address USING (loan_id)
      WHERE day <= DATE '2024-12-31' GROUP BY ALL)
WINDOW w AS (PARTITION BY state ORDER BY month_start)
