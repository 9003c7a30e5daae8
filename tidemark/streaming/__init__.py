"""Structured Streaming versions of the monitoring, alerting and scoring jobs.

Each ``start_*`` function returns a running query that stores its checkpoint and tables in one
output directory. Restarting with the same directory resumes without data loss or duplicates.
Late-arriving rows are always processed.
"""
