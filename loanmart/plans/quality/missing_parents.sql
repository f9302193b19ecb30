-- uses: load_statuses
WITH orphans AS (
    SELECT source_table, parent_id, count(*) AS orphan_rows, min(row_no) AS first_row_no
    FROM load_statuses WHERE status = 'orphan' GROUP BY ALL
)
SELECT *,
       CASE WHEN if(source_table = 'landed_loans',
                    parent_id IN (SELECT borrower_id FROM landed_borrowers),
                    parent_id IN (SELECT loan_id FROM landed_loans))
            THEN 'refused' ELSE 'unknown' END AS cause,
       (SELECT min(k.parent_id) FROM known_parents k
        WHERE k.source_table = o.source_table
          AND translate(trim(k.parent_id, ' '),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            = translate(trim(o.parent_id, ' '),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS near_match
FROM orphans o
