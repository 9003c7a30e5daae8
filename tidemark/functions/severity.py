"""Drift metrics and their severity thresholds."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, get, log, when

from tidemark.functions.sql import array_sql, literal_sql

# Severities are encoded as the levels 0, 1 and 2, so the most severe is simply the maximum.
LOW, MEDIUM, HIGH = range(3)
SEVERITIES = ("LOW", "MEDIUM", "HIGH")
STATUSES = ("OK", "WARNING", "CRITICAL")

# Smoothing constant that avoids log(0) for empty bins and categories.
PSI_EPSILON = 1e-10
# Without training values, the population stability index (PSI) is estimated as this multiple of the z-score.
PSI_PER_Z = 0.1


class SeverityLimits(NamedTuple):
    """The MEDIUM and HIGH severity thresholds for a metric."""

    medium: float
    high: float

    def reached_by(self, metric: str) -> Column:
        """Return the severity level of a SQL metric expression, comparing with ``>=``. Null maps to LOW."""
        return self._level(metric, ">=", otherwise=str(LOW))

    def undercut_by(self, p_value: str) -> Column:
        """Return the severity level of a p-value, comparing with ``<``. Null maps to LOW."""
        return self._level(p_value, "<", otherwise=str(LOW))

    def exceeded_by(self, metric: str) -> Column:
        """Return the severity level of a metric, comparing with ``>``. Null stays null."""
        return self._level(
            metric, ">", otherwise=f"if(({metric}) IS NULL, NULL, {LOW})"
        )

    def _level(self, metric: str, operator: str, otherwise: str) -> Column:
        is_high, is_medium = (
            f"({metric}) {operator} {literal_sql(float(limit))}"
            for limit in (self.high, self.medium)
        )
        return expr(
            f"CASE WHEN {is_high} THEN {HIGH} WHEN {is_medium} THEN {MEDIUM} ELSE {otherwise} END"
        )


@dataclass(frozen=True)
class DriftThresholds:
    """Severity thresholds for each drift test. The defaults suit batches of at least ten rows."""

    z_score: SeverityLimits = SeverityLimits(1.5, 2.5)
    ks_statistic: SeverityLimits = SeverityLimits(0.3, 0.5)
    psi: SeverityLimits = SeverityLimits(0.1, 0.25)
    share_shift: SeverityLimits = SeverityLimits(0.2, 0.35)
    p_value: SeverityLimits = SeverityLimits(0.05, 0.01)
    wasserstein: SeverityLimits = SeverityLimits(0.2, 0.5)
    # Minimum share shift for a p-value to count, since any difference is significant in a large batch.
    least_share_shift: float = 0.1


DEFAULT_THRESHOLDS = DriftThresholds()


def get_level_name(level: Column | str, names: tuple[str, ...] = SEVERITIES) -> Column:
    """Map a numeric level to its name. Null stays null."""
    return get(expr(array_sql(map(literal_sql, names))), level)


def z_score(mean: Column, train_mean: Column, train_std: Column) -> Column:
    """Return the absolute mean shift in training standard deviations, or 0 if the training data has no variance."""
    shift = F.abs(mean - train_mean)
    return when(train_std > 0, shift / train_std).when(shift.isNotNull(), 0.0)


def category_psi_sql(share: str, train_share: str) -> str:
    """Build SQL for a category's contribution to the one-sided PSI. ``PSI_EPSILON`` is added to both shares."""
    share, train_share = (
        f"({s} + {literal_sql(PSI_EPSILON)})" for s in (share, train_share)
    )
    return f"({share} * ln({share} / {train_share}))"


def bin_psi_term(share: Column, train_share: Column) -> Column:
    """Return a bin's contribution to the one-sided PSI. ``PSI_EPSILON`` replaces only zero or null shares."""
    share, train_share = (
        when(s > 0, s).otherwise(PSI_EPSILON) for s in (share, train_share)
    )
    return share * log(share / train_share)
