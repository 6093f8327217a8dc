"""Reports on credit risk, borrower profiles and repayment."""
