-- uses: landed_cells
WITH top AS (
    SELECT source_table, column_name, cell AS top_value, count(*) AS times
    FROM landed_cells WHERE NOT missing GROUP BY source_table, column_name, cell
    QUALIFY row_number() OVER (PARTITION BY source_table, column_name ORDER BY times DESC, cell) = 1
)
SELECT source_table, column_name, count(row_no) AS row_count,
       count(*) FILTER (missing) AS missing_count, count(*) FILTER (unreadable) AS unreadable_count,
       count(DISTINCT cell) FILTER (NOT missing) AS distinct_count,
       (max(length(cell)) FILTER (NOT missing))::INT AS max_length,
       top_value, coalesce(times, 0) AS top_count
FROM cell_rules
LEFT JOIN landed_cells USING (source_table, column_name)
LEFT JOIN top USING (source_table, column_name)
GROUP BY ALL
