"""Map churn probabilities to labels, risk bands and retention actions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, expr

from tidemark.functions.severity import SeverityLimits, get_level_name

RISK_BANDS = SeverityLimits(medium=0.5, high=0.7)
REPORTED_DECIMALS = 4

# Messages for LOW, MEDIUM and HIGH risk. RECOMMENDATIONS accompany batch predictions, while
# RETENTION_ACTIONS go to the retention team when a single customer is scored.
RECOMMENDATIONS = (
    "Low risk - standard service",
    "Monitor closely - prepare retention offer",
    "URGENT - Offer retention incentive (discount/upgrade)",
)
RETENTION_ACTIONS = (
    "Standard onboarding - Routine customer care",
    "Monitor closely - Prepare targeted retention offer",
    "URGENT - Immediate retention intervention required",
)


def churn_label(churn: str = "churn") -> Column:
    """Encode the churn label as 1 for exactly ``Yes``, 0 for exactly ``No`` and null otherwise."""
    return expr(f"CASE {churn} WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END")


def logistic(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def prediction(probability: str) -> Column:
    """Return 1 (churn) if the probability column exceeds 0.5, otherwise 0."""
    return expr(f"int({probability} > 0.5D)")


def get_prediction_label(
    probability: str, stay: str = "Stay", churn: str = "Churn"
) -> Column:
    return get_level_name(prediction(probability), (stay, churn))


def round_probability(probability: Column | str) -> Column:
    """Round a probability for reporting."""
    return F.round(probability, REPORTED_DECIMALS)


def risk_level(probability: str) -> Column:
    return get_level_name(RISK_BANDS.exceeded_by(probability))


def get_recommendation(
    probability: str, messages: tuple[str, ...] = RECOMMENDATIONS
) -> Column:
    return get_level_name(RISK_BANDS.exceeded_by(probability), messages)


def model_confidence(probability: str) -> Column:
    """Return ``1 - |p - 0.5|``. Despite its established name, it is highest where the model is least certain."""
    return round_probability(expr(f"1 - abs({probability} - 0.5D)"))
