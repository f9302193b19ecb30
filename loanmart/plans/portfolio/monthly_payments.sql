WITH months AS (
    SELECT date_trunc('month', date_paid)::DATE AS paid_month, count(*) AS payment_count,
           count(DISTINCT loan_id) AS paying_loans,
           coalesce(sum(amount_paid), 0)::DECIMAL(25, 4) AS paid_total
    FROM loan_payment WHERE date_paid IS NOT NULL GROUP BY ALL
)
SELECT m.*, (m.paid_total - coalesce(earlier.paid_total, 0))::DECIMAL(25, 4) AS monthly_change,
       (SELECT sum(paid_total) FROM months
        WHERE year(paid_month) = year(m.paid_month) AND paid_month <= m.paid_month
       )::DECIMAL(25, 4) AS year_to_date
FROM months m LEFT JOIN months earlier ON earlier.paid_month = m.paid_month - INTERVAL 1 MONTH
