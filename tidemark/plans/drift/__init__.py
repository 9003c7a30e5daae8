"""Batch drift detection against the training profile or reference rows."""
