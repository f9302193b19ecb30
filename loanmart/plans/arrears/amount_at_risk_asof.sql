-- uses: ledger_entries
SELECT loan_id, d.day AS valid_from, min(e.day) FILTER (e.day > d.day) AS valid_to,
       (sum(due) FILTER (e.day <= d.day))::DECIMAL(25, 4) AS due_to_date,
       (sum(paid) FILTER (e.day <= d.day))::DECIMAL(25, 4) AS paid_to_date,
       greatest(due_to_date - paid_to_date, 0)::DECIMAL(25, 4) AS amount_at_risk
FROM (SELECT DISTINCT loan_id, day FROM ledger_entries) d JOIN ledger_entries e USING (loan_id)
GROUP BY loan_id, d.day
