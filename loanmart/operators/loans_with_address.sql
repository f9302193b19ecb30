-- Every loan with its borrower's address, if that borrower is found.
SELECT l.*, state, city, zip_code, b.borrower_id IS NOT NULL AS has_borrower
FROM loan_table l LEFT JOIN borrower_table b ON b.borrower_id = l.borrower_id
