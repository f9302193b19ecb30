-- Every landed row with its typed cells by place, its defect, its key and the parent it names.
-- uses: landed_cells
WITH gathered AS (
    SELECT source_table, row_no,
           list(text_value ORDER BY place) AS texts,
           list(number_value ORDER BY place) AS numbers,
           list(moment ORDER BY place) AS moments,
           first({'defect': defect, 'name': column_name, 'cell': cell}
                 ORDER BY list_position(['null_key', 'bad_value', 'bad_date'], defect), place)
               FILTER (defect IS NOT NULL) AS fault,
           bool_or(unreadable AND kind = 'date') AS has_unreadable_date
    FROM landed_cells GROUP BY ALL
)
SELECT *, fault.defect AS defect,
       texts[if(source_table = 'landed_borrowers', 1, 2)] AS row_key,
       if(source_table = 'landed_borrowers', NULL, texts[1]) AS parent_id
FROM gathered
