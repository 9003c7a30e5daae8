"""Churn risk and model quality metrics computed from logged scores."""
