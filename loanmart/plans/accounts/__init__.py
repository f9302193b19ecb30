"""Loan accounting: statements, payment allocation and interest."""
