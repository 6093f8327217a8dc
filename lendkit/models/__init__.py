"""Risk, pricing and borrower models, fitted on all loans.

Loan data stays distributed. Only model parameters are collected to the driver, and each model is
applied as a column expression.
"""
