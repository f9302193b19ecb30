-- uses: loans_with_address
SELECT CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'total' END AS level,
       state, city, count(*) AS loan_count, count(DISTINCT borrower_id) AS borrower_count,
       coalesce(sum(loan_amount), 0)::DECIMAL(35, 2) AS loan_amount_total,
       count(*) / (SELECT nullif(count(*), 0) FROM loan_table) AS loan_share
FROM loans_with_address GROUP BY ROLLUP (state, city)
