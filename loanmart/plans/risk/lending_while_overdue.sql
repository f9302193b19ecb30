-- uses: ledger_entries
WITH other_loans AS (
    SELECT l.loan_id, l.borrower_id, l.date_of_release, sum(due - paid) AS owed
    FROM loan_table l
    JOIN loan_table other ON other.borrower_id = l.borrower_id AND other.loan_id <> l.loan_id
    JOIN ledger_entries e ON e.loan_id = other.loan_id AND e.day < l.date_of_release
    GROUP BY l.loan_id, l.borrower_id, l.date_of_release, other.loan_id
)
SELECT loan_id, borrower_id, date_of_release, count(*) AS overdue_loans,
       sum(owed)::DECIMAL(25, 4) AS overdue_amount
FROM other_loans WHERE owed > 0 GROUP BY ALL
