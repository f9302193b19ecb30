-- Every loan on every single day from its first entry through the report date.
-- uses: ledger_entries
WITH calendar AS (
    SELECT loan_id, sum(due) AS scheduled,
           unnest(generate_series(least(min(day), DATE '2024-12-31'), DATE '2024-12-31',
                                  INTERVAL 1 DAY))::DATE AS day
    FROM ledger_entries GROUP BY loan_id
), moves AS (
    SELECT loan_id, day, sum(due) AS due, sum(paid) AS paid FROM ledger_entries GROUP BY ALL
), sums AS (
    SELECT loan_id, day, scheduled,
           coalesce(sum(due) OVER so_far, 0)::DECIMAL(25, 4) AS due_to_date,
           coalesce(sum(paid) OVER so_far, 0)::DECIMAL(25, 4) AS paid_to_date
    FROM calendar LEFT JOIN moves USING (loan_id, day)
    WINDOW so_far AS (PARTITION BY loan_id ORDER BY day)
), oldest AS (
    SELECT loan_id, paid_to_date, min(i.day) AS oldest_unpaid
    FROM (SELECT DISTINCT loan_id, paid_to_date FROM sums) JOIN instalments i USING (loan_id)
    WHERE due_so_far > paid_to_date GROUP BY ALL
)
SELECT loan_id, day, scheduled, due_to_date, paid_to_date,
       greatest(due_to_date - paid_to_date, 0)::DECIMAL(25, 4) AS amount_at_risk,
       greatest(scheduled - paid_to_date, 0)::DECIMAL(25, 4) AS balance,
       CASE WHEN oldest_unpaid <= day THEN oldest_unpaid END AS oldest_due_date,
       coalesce(day - oldest_due_date, 0)::INT AS days_past_due
FROM sums LEFT JOIN oldest USING (loan_id, paid_to_date)
