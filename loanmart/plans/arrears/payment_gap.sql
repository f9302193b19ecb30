-- uses: report_day_positions
SELECT *, (expected_to_date - paid_to_date)::DECIMAL(25, 4) AS gap,
       paid_to_date::DOUBLE / nullif(expected_to_date, 0) AS paid_ratio
FROM (SELECT loan_id, coalesce(due_to_date, 0) AS expected_to_date,
             coalesce(paid_to_date, 0) AS paid_to_date
      FROM loan_table LEFT JOIN report_day_positions USING (loan_id))
