"""Health scores from 0 to 100. Penalties use decimals so floating-point error cannot lower the floored score."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

FINDINGS = ("critical_cves", "high_cves", "suspicious_packages", "open_security_issues")

# Points deducted per finding and, for the capped score, the maximum penalty per finding type.
CAPPED_PENALTIES = {
    "critical_cves": ("2", 20),
    "high_cves": ("0.5", 15),
    "suspicious_packages": ("1", 10),
    "open_security_issues": ("0.5", 5),
}
LINEAR_PENALTIES = {
    "critical_cves": "3",
    "high_cves": "1.5",
    "suspicious_packages": "0.3",
    "open_security_issues": "1",
}


def _penalty(finding: str, points: str) -> Column:
    return F.coalesce(F.col(finding), F.lit(0)) * F.lit(Decimal(points))


def _score(penalties: list[Column]) -> Column:
    return F.greatest(F.floor(100 - sum(penalties)), F.lit(0)).cast("int")


def capped_score() -> Column:
    """Compute the daily job's score from the ``FINDINGS`` columns. Penalty caps keep it at 50 or above."""
    return _score(
        [
            F.least(_penalty(name, points), F.lit(cap))
            for name, (points, cap) in CAPPED_PENALTIES.items()
        ]
    )


def linear_score() -> Column:
    """Compute the refresh job's score from the ``FINDINGS`` columns, with uncapped penalties and a minimum of 0."""
    return _score([_penalty(name, points) for name, points in LINEAR_PENALTIES.items()])


def health_status(score: Column) -> Column:
    """Map a health score to its dashboard status label."""
    return (
        F.when(score >= 80, "Good")
        .when(score >= 60, "Moderate")
        .when(score >= 40, "Elevated Risk")
        .otherwise("Critical")
    )
