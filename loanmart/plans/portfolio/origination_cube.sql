-- uses: loans_with_address
SELECT grouping(release_year, state, frequency)::INT AS totalled, release_year, state, frequency,
       count(*) AS loan_count, coalesce(sum(loan_amount), 0)::DECIMAL(35, 2) AS loan_amount_total,
       coalesce(sum(downpayment), 0)::DECIMAL(35, 2) AS downpayment_total, avg(term) AS mean_term,
       sum(interest_rate * weight)::DOUBLE / sum(weight) AS weighted_rate
FROM (SELECT *, year(date_of_release)::INT AS release_year,
             translate(trim(payment_frequency, ' '),
                       'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS frequency,
             if(loan_amount > 0 AND interest_rate IS NOT NULL, loan_amount, NULL) AS weight
      FROM loans_with_address)
GROUP BY CUBE (release_year, state, frequency) HAVING count(*) > 0
