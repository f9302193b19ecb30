-- For each landed column: its place, its kind, its size (a length, or a bound on numbers), its
-- scale, and the defects that a missing and an unreadable cell cause.
SELECT * FROM (VALUES
    ('landed_borrowers', 'borrower_id', 1, 'text', 100, NULL, 'null_key', 'bad_value'),
    ('landed_borrowers', 'state', 2, 'text', 100, NULL, NULL, 'bad_value'),
    ('landed_borrowers', 'city', 3, 'text', 100, NULL, NULL, 'bad_value'),
    ('landed_borrowers', 'zip_code', 4, 'text', 20, NULL, NULL, 'bad_value'),
    ('landed_borrowers', 'created_at', 5, 'date', NULL, NULL, NULL, 'bad_date'),
    ('landed_loans', 'borrower_id', 1, 'text', 100, NULL, NULL, 'bad_value'),
    ('landed_loans', 'loan_id', 2, 'text', 100, NULL, 'null_key', 'bad_value'),
    ('landed_loans', 'date_of_release', 3, 'date', NULL, NULL, NULL, NULL),
    ('landed_loans', 'term', 4, 'number', 2147483648, 0, NULL, 'bad_value'),
    ('landed_loans', 'interest_rate', 5, 'number', 1000, 2, NULL, 'bad_value'),
    ('landed_loans', 'loan_amount', 6, 'number', 100000000000000000000000, 2, NULL, 'bad_value'),
    ('landed_loans', 'downpayment', 7, 'number', 100000000000000000000000, 2, NULL, 'bad_value'),
    ('landed_loans', 'payment_frequency', 8, 'text', 50, NULL, NULL, 'bad_value'),
    ('landed_loans', 'maturity_date', 9, 'date', NULL, NULL, NULL, NULL),
    ('landed_schedules', 'loan_id', 1, 'text', 100, NULL, NULL, 'bad_value'),
    ('landed_schedules', 'schedule_id', 2, 'text', 100, NULL, 'null_key', 'bad_value'),
    ('landed_schedules', 'expected_payment_date', 3, 'date', NULL, NULL, NULL, 'bad_date'),
    ('landed_schedules', 'expected_payment_amount', 4, 'number', 10000000000000, 2, NULL,
     'bad_value'),
    ('landed_payments', 'loan_id_fk', 1, 'text', 255, NULL, 'null_key', 'bad_value'),
    ('landed_payments', 'payment_id_pk', 2, 'text', 255, NULL, 'null_key', 'bad_value'),
    ('landed_payments', 'amount_paid', 3, 'date', NULL, NULL, 'bad_date', 'bad_date'),
    ('landed_payments', 'date_paid', 4, 'number', 100000000000, 4, NULL, 'bad_value')
) rules (source_table, column_name, place, kind, size, scale, if_missing, if_unreadable)
