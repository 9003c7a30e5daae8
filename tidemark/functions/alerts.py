"""Column expressions for the alert policy, alert IDs and alert messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    sha1,
    substring,
    when,
)

NO_ALERT = "NONE"
POLICIES = ("warning", "critical")
DEFAULT_POLICY = "warning"

# Messages sent to users and downstream systems.
ALERT_MESSAGE = "Drift status=%s | high=%d, medium=%d | batch=%s"
NO_ALERT_MESSAGE = "No alert triggered for current drift status"
SUPPRESSION_REASON = "cooldown_active_%dm"
CRITICAL_VERDICT = "CRITICAL - Drift alert triggered. Immediate action recommended."
WARNING_VERDICT = "WARNING - Drift alert triggered. Monitor and investigate."
SUPPRESSED_VERDICT = (
    "WARNING - Moderate drift detected. Alert policy suppressed notification."
)
OK_VERDICT = "OK - No significant drift detected."
CRITICAL_GUIDANCE = "Don't act on this batch's scores until its source and the model's accuracy have been checked."
WARNING_GUIDANCE = "The scores are still usable. See whether the listed features drift again in later deliveries."
CRITICAL_DRIFT_MESSAGE = (
    "⚠️ CRITICAL DRIFT: %d HIGH severity features. Predictions may be unreliable!"
)
WARNING_DRIFT_MESSAGE = (
    "⚠️ MODERATE DRIFT: %d MEDIUM severity features. Monitor predictions."
)
NO_DRIFT_MESSAGE = "✓ No significant drift"


def alert_level(status: Column, policy: Column) -> Column:
    """Return the alert level. CRITICAL always alerts; WARNING alerts only under the default ``warning`` policy."""
    alerts_on_warning = coalesce(policy, lit(DEFAULT_POLICY)) == "warning"
    should_alert = (status == "CRITICAL") | ((status == "WARNING") & alerts_on_warning)
    return when(should_alert, status).otherwise(NO_ALERT)


def alert_message(
    level: Column, high_count: Column, medium_count: Column, run_name: Column
) -> Column:
    """Format a run's one-line alert message, or return ``NO_ALERT_MESSAGE`` if no alert was triggered."""
    message = format_string(ALERT_MESSAGE, level, high_count, medium_count, run_name)
    return when(level != NO_ALERT, message).otherwise(NO_ALERT_MESSAGE)


def verdict(status: Column, level: Column) -> Column:
    """Return a message summarizing the drift status and the alert decision."""
    return (
        when(level == "CRITICAL", CRITICAL_VERDICT)
        .when(level == "WARNING", WARNING_VERDICT)
        .when(status == "WARNING", SUPPRESSED_VERDICT)
        .otherwise(OK_VERDICT)
    )


def get_guidance(level: Column) -> Column:
    return when(level == "CRITICAL", CRITICAL_GUIDANCE).otherwise(WARNING_GUIDANCE)


def drift_warning(status: Column, high_count: Column, medium_count: Column) -> Column:
    """Return the drift message attached to a prediction, or null if there is no drift status."""

    def fill_template(template: str, count: Column) -> Column:
        """Insert the count with ``concat``, since ``format_string`` would reparse the template for every row."""
        prefix, suffix = template.split("%d")
        return concat(lit(prefix), count.cast("string"), lit(suffix))

    return (
        when(status == "CRITICAL", fill_template(CRITICAL_DRIFT_MESSAGE, high_count))
        .when(status == "WARNING", fill_template(WARNING_DRIFT_MESSAGE, medium_count))
        .when(status == "OK", NO_DRIFT_MESSAGE)
    )


def fingerprint(
    level: Column, status: Column, high_count: Column, medium_count: Column
) -> Column:
    """Return an alert's deduplication key. The batch is not part of the key."""
    counts = (
        coalesce(count, lit(0)).cast("string") for count in (high_count, medium_count)
    )
    return sha1(concat_ws("|", level, coalesce(status, lit("UNKNOWN")), *counts))


def alert_id(level: Column, run_name: Column, emitted_at: Column) -> Column:
    """An id such as ``ALERT-C-327a0a68db``, which a rerun reproduces."""
    digest = sha1(concat_ws("|", level, run_name, emitted_at))
    return concat_ws(
        "-", lit("ALERT"), substring(level, 1, 1), substring(digest, 1, 10)
    )


def suppression_reason(suppressed: Column, cooldown_minutes: Column) -> Column:
    return when(suppressed, format_string(SUPPRESSION_REASON, cooldown_minutes))


def delivery(enabled: Column) -> Column:
    """Derive a triggered alert's delivery status from ``suppressed``, ``webhook_sent`` and ``webhook_error``."""
    return (
        when(~enabled, "DISABLED")
        .when(col("suppressed"), "SUPPRESSED")
        .when(col("webhook_sent"), "DELIVERED")
        .when(col("webhook_error").isNotNull(), "FAILED")
        .otherwise("CONSOLE_ONLY")
    )
