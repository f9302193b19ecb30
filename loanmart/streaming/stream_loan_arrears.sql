-- uses: report_day_positions
SELECT loan_id,
       (SELECT count(*) FROM counted_payments p
        WHERE p.loan_id = r.loan_id AND day <= DATE '2024-12-31') AS payment_count,
       paid_to_date AS paid_total, amount_at_risk, days_past_due
FROM report_day_positions r WHERE scheduled > 0
