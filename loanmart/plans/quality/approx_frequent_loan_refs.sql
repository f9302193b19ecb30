SELECT loan_id_fk AS loan_ref, count(*) AS estimated_rows,
       (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM landed_payments WHERE loan_id_fk NOT IN ('', 'NA', 'NULL', 'NaN')
GROUP BY loan_id_fk
QUALIFY estimated_rows * 500 > total_rows
