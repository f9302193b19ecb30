-- uses: loans_with_address
SELECT date_paid, state, count(*) FILTER (NOT late) AS timely_count,
       coalesce(sum(amount_paid) FILTER (NOT late), 0)::DECIMAL(25, 4) AS timely_amount,
       count(*) FILTER (late) AS late_count,
       coalesce(sum(amount_paid) FILTER (late), 0)::DECIMAL(25, 4) AS late_amount
FROM (SELECT *, coalesce(timezone('UTC', created_at)::DATE - date_paid > 7, false) AS late
      FROM loan_payment WHERE date_paid IS NOT NULL)
LEFT JOIN loans_with_address USING (loan_id)
GROUP BY date_paid, state
