"""Quality gate that raises an error or logs a warning when data quality checks fail."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from crawlgauge.functions.literals import literal
from crawlgauge.operators.frames import union_all

log = logging.getLogger(__name__)


class CheckFailed(RuntimeError):
    """Raised when an enforced check fails, before any dependent output is written."""

    def __init__(self, failures: Sequence[str]):
        super().__init__("; ".join(failures))
        self.failures = list(failures)


@dataclass(frozen=True)
class Gate:
    """Data quality thresholds, and whether a violation fails the job or only logs a warning."""

    enforce: bool = True
    min_pages_per_client: int = 20_000_000
    max_corrupted_pages: int = 200
    min_countries: int = 236
    devices: int = 3
    ranks: int = 10

    def require(self, check_results: Mapping[str, DataFrame]) -> None:
        """Evaluate named check results, each with one row per month or client and a ``failed`` flag.

        Raises:
            CheckFailed: If any row failed and the gate is enforced.
        """
        failures_df = union_all(
            result.where("failed").selectExpr(
                f"{literal(name + ' ')} || to_json(struct(*)) AS text"
            )
            for name, result in check_results.items()
        )
        failures = sorted(row.text for row in failures_df.collect())
        if failures and self.enforce:
            raise CheckFailed(failures)
        if failures:
            log.warning("Going on despite failed checks: %s", "; ".join(failures))


ENFORCED = Gate()
WARN_ONLY = Gate(enforce=False)
