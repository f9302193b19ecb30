-- uses: load_statuses
SELECT source_table, row_no, status, column_name, cell,
       if(status = 'duplicate', first_no, NULL) AS kept_row_no
FROM load_statuses JOIN landed_cells USING (source_table, row_no)
WHERE CASE status WHEN 'orphan' THEN place = 1
                  WHEN 'duplicate' THEN place = if(source_table = 'landed_borrowers', 1, 2)
                  ELSE column_name = fault.name END
