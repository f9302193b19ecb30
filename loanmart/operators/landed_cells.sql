-- Every landed cell as a row of its own, read by the rule for its column.
-- uses: cell_rules
WITH cells AS (
    SELECT 'landed_borrowers' AS source_table, row_no, column_name, cell FROM landed_borrowers
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (borrower_id, state, city, zip_code, created_at))
    UNION ALL
    SELECT 'landed_loans', row_no, column_name, cell FROM landed_loans
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        borrower_id, loan_id, date_of_release, term, interest_rate, loan_amount, downpayment,
        payment_frequency, maturity_date))
    UNION ALL
    SELECT 'landed_schedules', row_no, column_name, cell FROM landed_schedules
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        loan_id, schedule_id, expected_payment_date, expected_payment_amount))
    UNION ALL
    SELECT 'landed_payments', row_no, column_name, cell FROM landed_payments
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        loan_id_fk, payment_id_pk, amount_paid, date_paid))
), readings AS (
    SELECT *, cell IS NULL OR cell IN ('', 'NA', 'NULL', 'NaN') AS missing, trim(cell, ' ') AS bare,
           CASE WHEN regexp_full_match(bare, '[+-]?[0-9]+(\.[0-9]+)?') THEN try_cast(
               regexp_extract(bare, '[+-]?[0-9]+(\.[0-9]{1,6})?') AS DECIMAL(38, 6)) END AS number,
           [CASE WHEN regexp_full_match(bare, '[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}')
                 THEN try_strptime(bare, '%Y-%m-%d') END,
            CASE WHEN regexp_full_match(bare, '[0-9]{1,2}/[0-9]{1,2}/[1-9][0-9]{3}')
                 THEN try_strptime(bare, '%m/%d/%Y') END,
            CASE WHEN regexp_full_match(bare, '[0-9]{1,2}/[0-9]{1,2}/[1-9][0-9]{3}')
                 THEN try_strptime(bare, '%d/%m/%Y') END,
            CASE WHEN regexp_full_match(bare, '[0-9]{1,2}-[A-Za-z]{3}-[1-9][0-9]{3}')
                 THEN try_strptime(bare, '%d-%b-%Y') END,
            CASE WHEN regexp_full_match(bare, '[1-9][0-9]{7}')
                 THEN try_strptime(bare, '%Y%m%d') END,
            CASE WHEN regexp_full_match(bare, '[1-9][0-9]{3}(-[0-9]{2}){2} [0-9]{2}(:[0-9]{2}){2}')
                 THEN try_strptime(bare, '%Y-%m-%d %H:%M:%S') END] AS by_form
    FROM cells
), typed AS (
    SELECT *, list_any_value(by_form) AS moment,
           if(NOT missing AND length(cell) <= size, cell, NULL) AS text_value,
           CASE scale WHEN 0 THEN round(number, 0)::DECIMAL(38, 4)
                      WHEN 2 THEN round(number, 2)::DECIMAL(38, 4)
                      WHEN 4 THEN round(number, 4) END AS rounded,
           if(abs(rounded) < size OR (scale = 0 AND rounded = -size), rounded, NULL) AS number_value
    FROM readings JOIN cell_rules USING (source_table, column_name)
)
SELECT *, NOT missing AND CASE kind WHEN 'text' THEN text_value IS NULL
                                    WHEN 'number' THEN number_value IS NULL
                                    ELSE moment IS NULL END AS unreadable,
       CASE WHEN missing THEN if_missing WHEN unreadable THEN if_unreadable END AS defect
FROM typed
