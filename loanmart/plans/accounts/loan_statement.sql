-- uses: instalments, counted_payments
SELECT loan_id, row_number() OVER w AS line_no, day AS entry_date, entry_type, entry_id,
       amount::DECIMAL(25, 4) AS amount, (sum(amount) OVER w)::DECIMAL(25, 4) AS balance
FROM (SELECT loan_id, day, 'due' AS entry_type, schedule_id AS entry_id, due AS amount
      FROM instalments
      UNION ALL SELECT loan_id, day, 'payment', payment_id, -paid FROM counted_payments)
WHERE day <= DATE '2024-12-31'
WINDOW w AS (PARTITION BY loan_id ORDER BY day, entry_type = 'payment', entry_id)
