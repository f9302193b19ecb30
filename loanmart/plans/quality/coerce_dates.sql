-- uses: landed_cells
SELECT source_table, row_no, column_name, moment::DATE AS parsed_date,
       if(moment IS NULL, NULL, list_position(by_form, moment))::INT AS form_no,
       coalesce(by_form[2] <> by_form[3], false) AS ambiguous
FROM landed_cells WHERE kind = 'date' AND NOT missing
