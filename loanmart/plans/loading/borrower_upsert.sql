-- uses: sound_borrowers
WITH latest AS (
    FROM sound_borrowers QUALIFY row_no = max(row_no) OVER (PARTITION BY borrower_id)
)
SELECT borrower_id, n.state, n.city, n.zip_code, b.created_at,
       if(n.state IS DISTINCT FROM b.state OR n.city IS DISTINCT FROM b.city
          OR n.zip_code IS DISTINCT FROM b.zip_code, 'updated', 'unchanged') AS action
FROM borrower_table b JOIN latest n USING (borrower_id)
UNION ALL SELECT *, 'unchanged' FROM borrower_table ANTI JOIN latest USING (borrower_id)
UNION ALL
SELECT * EXCLUDE (row_no), 'inserted' FROM latest ANTI JOIN borrower_table USING (borrower_id)
