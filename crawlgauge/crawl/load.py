"""Load staged months into the published tables.

Loads are idempotent: each overwrites only its target partitions, so it can be rerun or retried after
a failure without losing or duplicating rows. Staged duplicates and retests are published as is.
A store loaded with one max rank rejects loads with a different one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from crawlgauge.crawl.repair import repair_pages
from crawlgauge.crawl.tables import CSS, PAGES, REQUESTS
from crawlgauge.functions.dates import Months
from crawlgauge.functions.literals import is_in
from crawlgauge.functions.vitals import CLIENTS
from crawlgauge.quality.gate import ENFORCED, Gate
from crawlgauge.quality.staging import check_staging
from crawlgauge.sources.inputs import Inputs
from crawlgauge.sources.schemas import (
    STAGED_CSS,
    STAGED_PAGES,
    STAGED_REQUESTS,
    TECH_CATALOG,
)
from crawlgauge.sources.store import Store

IS_KNOWN_CLIENT = is_in("client", CLIENTS)


def load_pages(
    inputs: Inputs, store: Store, months: Months, gate: Gate = ENFORCED
) -> None:
    """Validate the staged pages, then publish them.

    Raises:
        CheckFailed: If the gate is enforced and a check fails. Nothing is written in that case.
    """
    check_staging(inputs, months, gate)
    load_checked_pages(inputs, store, months)


def load_checked_pages(inputs: Inputs, store: Store, months: Months) -> None:
    """Publish the staged pages with their technology detections repaired.

    Repairing during the load avoids rewriting the month and ensures readers never see unrepaired data.
    """
    store.admit(inputs.max_rank)
    pages = inputs.read(STAGED_PAGES, months).where(IS_KNOWN_CLIENT)
    store.replace(
        PAGES,
        repair_pages(pages, inputs.read(TECH_CATALOG)),
        sized_like=pages,
        date=months,
    )


def publishable_requests(requests: DataFrame) -> DataFrame:
    """Filter to requests attributable to a page: a known client and non-null ``rank`` and ``is_root_page``."""
    return requests.where(
        f"{IS_KNOWN_CLIENT} AND is_root_page IS NOT NULL AND rank IS NOT NULL"
    )


def load_requests(inputs: Inputs, store: Store, months: Months) -> None:
    """Publish the staged requests, shuffling their wide columns only once."""
    store.admit(inputs.max_rank)
    store.replace(
        REQUESTS,
        publishable_requests(inputs.read(STAGED_REQUESTS, months)),
        date=months,
    )


def load_stylesheets(
    inputs: Inputs, store: Store, months: Months, clients: Sequence[str] = CLIENTS
) -> None:
    """Publish the staged stylesheets for ``clients``, leaving other clients' partitions unchanged."""
    store.admit(inputs.max_rank)
    store.replace(CSS, inputs.read(STAGED_CSS, months), date=months, client=clients)
