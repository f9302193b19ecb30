-- uses: sound_schedules
SELECT *, NULL::BIGINT AS source_row_no FROM payment_schedule
UNION ALL
SELECT * EXCLUDE (row_no), TIMESTAMP '2025-04-01 00:00:00', row_no FROM sound_schedules
WHERE (loan_id IS NULL OR loan_id IN (SELECT loan_id FROM loan_table))
  AND schedule_id NOT IN (SELECT schedule_id FROM payment_schedule)
QUALIFY row_no = min(row_no) OVER (PARTITION BY schedule_id)
