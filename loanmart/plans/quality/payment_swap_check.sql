-- uses: landed_cells
WITH both_ways AS (
    SELECT row_no, column_name, moment,
           if(abs(round(number, 4)) < 100000000000, round(number, 4), NULL) AS amount
    FROM landed_cells WHERE source_table = 'landed_payments'
), layouts AS (
    SELECT row_no, a.amount,
           CASE WHEN a.moment IS NOT NULL AND d.amount IS NOT NULL THEN 'crossed'
                WHEN a.amount IS NOT NULL AND d.moment IS NOT NULL THEN 'straight'
                ELSE 'unclear' END AS layout
    FROM both_ways a JOIN both_ways d USING (row_no)
    WHERE a.column_name = 'amount_paid' AND d.column_name = 'date_paid'
)
SELECT timezone('UTC', landed_at)::DATE AS landed_day,
       count(*) FILTER (layout = 'crossed') AS crossed_rows,
       count(*) FILTER (layout = 'straight') AS straight_rows,
       count(*) FILTER (layout = 'unclear') AS unclear_rows,
       coalesce(sum(amount) FILTER (layout = 'straight'), 0)::DECIMAL(25, 4) AS straight_amount,
       straight_rows > crossed_rows AS layout_changed
FROM layouts JOIN landed_payments USING (row_no) GROUP BY landed_day
