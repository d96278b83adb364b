"""Imputation steps, each implemented as a DataFrame transformation."""
