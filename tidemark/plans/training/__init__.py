"""Preparing training data and fitting churn models."""
