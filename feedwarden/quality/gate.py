"""Quality gate that blocks publishing when a table fails its checks."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from feedwarden.quality.checks import Check, run_checks
from feedwarden.session import materialize
from feedwarden.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CheckResult:
    """One row of a ``run_checks`` report."""

    check_no: int
    check_name: str
    passed: bool
    observed: int | None
    message: str
    details: str


class QualityError(Exception):
    """Raised when a blocking check fails. ``result`` is the failure; ``results`` also includes the preceding checks."""

    def __init__(self, results: Sequence[CheckResult]):
        self.results = list(results)
        self.result = self.results[-1]
        super().__init__(f"{self.result.check_name} failed: {self.result.message}")


def enforce_checks(
    df: DataFrame, checks: Sequence[Check], report_only: bool = False
) -> list[CheckResult]:
    """Run the checks and raise ``QualityError`` on the first failure. With ``report_only``, only log failures."""
    results = [CheckResult(**row.asDict()) for row in run_checks(df, checks).collect()]
    for check_no, result in enumerate(results, start=1):
        if not result.passed:
            log.warning("Check %s failed: %s", result.check_name, result.message)
            if not report_only:
                raise QualityError(results[:check_no])
    return results


def publish_if_valid(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    checks: Sequence[Check],
    report_only: bool = False,
) -> list[CheckResult]:
    """Overwrite the table if ``df`` passes ``enforce_checks``; otherwise leave it unchanged.

    ``df`` is materialized once, so the published data is exactly what was validated.
    """
    candidate_df = materialize(df, "candidate")
    results = enforce_checks(candidate_df, checks, report_only)
    warehouse.replace(name, candidate_df)
    return results
