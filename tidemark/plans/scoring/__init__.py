"""Scoring batches and single requests with the deployed model."""
