"""Alert thresholds and flags for trap counts and risk probabilities."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

# Growers apply treatment once this many moths are caught over three consecutive counts (about a week).
ALERT_MOTH_THRESHOLD = 3
ALERT_COUNTS = 3

RISK_PROBABILITY_THRESHOLD = 0.5


def detected() -> Column:
    """Return 1 if the sum of ``moths_1`` to ``moths_3`` reaches the alert threshold, else 0. Nulls count as 0."""
    counts = (
        coalesce(f"moths_{lag}", lit(0)).cast("long")
        for lag in range(1, ALERT_COUNTS + 1)
    )
    return (sum(counts) >= ALERT_MOTH_THRESHOLD).cast("int")


def at_risk(probability: Column) -> Column:
    """Return 1 if ``probability`` is at or above the risk threshold, else 0."""
    return (probability >= RISK_PROBABILITY_THRESHOLD).cast("int")
