-- uses: landed_rows
WITH periods AS (
    SELECT defect, time_bucket(INTERVAL 6 HOUR, timezone('UTC', landed_at))
                   - to_hours(unnest([0, 6, 12, 18])) AS start
    FROM landed_rows JOIN landed_payments USING (row_no) WHERE source_table = 'landed_payments'
)
SELECT timezone('UTC', start) AS period_start, count(*) AS row_count,
       count(*) FILTER (defect = 'null_key') AS null_key_rows,
       count(*) FILTER (defect = 'bad_value') AS bad_value_rows,
       count(*) FILTER (defect = 'bad_date') AS bad_date_rows,
       count(*) >= 10 AND count(defect) * 5 > count(*) AS alert
FROM periods GROUP BY start
