"""Imputation reports: input quality, completeness, accuracy and cross-sample comparisons."""
