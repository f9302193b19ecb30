SELECT *, (sum(amount) OVER (same_month ORDER BY lag_months))::DECIMAL(25, 4) AS amount_known,
       amount_known::DOUBLE / nullif(sum(amount) OVER same_month, 0) AS share_known
FROM (SELECT date_trunc('month', date_paid)::DATE AS paid_month,
             greatest(date_diff('month', date_paid, timezone('UTC', created_at)::DATE), 0)::INT
                 AS lag_months,
             count(*) AS payment_count, coalesce(sum(amount_paid), 0)::DECIMAL(25, 4) AS amount
      FROM loan_payment WHERE date_paid IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL)
WINDOW same_month AS (PARTITION BY paid_month)
