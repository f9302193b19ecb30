-- State and city names that differ from a commoner one only in case, outer spaces or Unicode form.
WITH names AS (
    SELECT column_name, spelling, count(*) AS borrowers
    FROM (SELECT state, city FROM borrower_table)
    UNPIVOT (spelling FOR column_name IN (state, city))
    GROUP BY ALL
)
SELECT *, first(spelling) OVER (
           PARTITION BY column_name, lower(nfc_normalize(trim(spelling, ' ')))
           ORDER BY borrowers DESC, spelling) AS usual_spelling
FROM names
QUALIFY spelling <> usual_spelling
