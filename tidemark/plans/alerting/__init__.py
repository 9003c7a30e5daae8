"""Monitoring runs, alerts, alert cooldown and alert delivery."""
