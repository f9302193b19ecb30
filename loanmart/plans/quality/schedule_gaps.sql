-- Stretches of a schedule in which the loan's payment frequency calls for further instalments.
-- uses: instalments
WITH stretches AS (
    SELECT DISTINCT loan_id, day AS last_due,
           (SELECT min(day) FROM instalments n WHERE n.loan_id = i.loan_id AND n.day > i.day)
               AS next_due
    FROM instalments i
    UNION ALL
    SELECT loan_id, NULL, (SELECT min(day) FROM instalments n WHERE n.loan_id = l.loan_id)
    FROM loan_table l
), measured AS (
    SELECT *, coalesce(last_due, date_of_release) AS since,
           coalesce(next_due, maturity_date) AS till,
           till - since AS days, date_diff('month', since, till) AS months
    FROM stretches JOIN loan_table USING (loan_id)
)
SELECT loan_id, last_due, next_due,
       (CASE lower(trim(payment_frequency, ' '))
            WHEN 'weekly' THEN days // 7 WHEN 'biweekly' THEN days // 14
            WHEN 'monthly' THEN months WHEN 'quarterly' THEN months // 3
        END - (next_due IS NOT NULL)::INT)::INT AS missing_instalments
FROM measured
WHERE missing_instalments > 0
