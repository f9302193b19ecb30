SELECT s.row_no AS schedule_row_no, l.row_no AS loan_row_no, s.loan_id,
       l.landed_at > s.landed_at AS loan_came_later
FROM landed_schedules s LEFT JOIN landed_loans l
    ON l.loan_id = s.loan_id
   AND abs(epoch_us(l.landed_at) - epoch_us(s.landed_at)) <= 168 * 3600 * 1000000::BIGINT
WHERE s.loan_id NOT IN ('', 'NA', 'NULL', 'NaN')
  AND s.loan_id NOT IN (SELECT loan_id FROM loan_table)
