-- uses: sound_borrowers
WITH seen AS (
    SELECT s.borrower_id, s.state, s.city, s.zip_code, landed_at, row_no
    FROM sound_borrowers s JOIN landed_borrowers USING (row_no)
    UNION ALL
    SELECT borrower_id, state, city, zip_code, NULL, NULL FROM borrower_table
), moves AS (
    FROM seen
    WINDOW w AS (PARTITION BY borrower_id ORDER BY landed_at NULLS FIRST, row_no)
    QUALIFY row_number() OVER w = 1 OR state IS DISTINCT FROM lag(state) OVER w
         OR city IS DISTINCT FROM lag(city) OVER w OR zip_code IS DISTINCT FROM lag(zip_code) OVER w
)
SELECT borrower_id, (row_number() OVER w)::INT AS version_no, state, city, zip_code,
       landed_at AS valid_from, lead(landed_at) OVER w AS valid_to
FROM moves
WINDOW w AS (PARTITION BY borrower_id ORDER BY landed_at NULLS FIRST, row_no)
