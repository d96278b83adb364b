"""Regression models that predict site methylation, fitted for all samples at once.

A cohort needs one model per sample, and a single sample may not fit in a task's memory, so neither
one training job nor one task per sample would scale. Instead, Spark aggregates each sample's rows
into fixed-size sufficient statistics, and only those are passed to Python.
"""
