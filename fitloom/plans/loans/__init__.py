"""Loan approval: binary classification with imbalanced classes."""
