"""Lenses: named subsets of home pages for which every metric is reported."""

from collections.abc import Sequence
from dataclasses import dataclass

from crawlgauge.functions.literals import literal


@dataclass(frozen=True)
class Lens:
    """A named page filter. ``condition`` is a SQL predicate on the pages table."""

    name: str
    condition: str


def _uses_technology(technology: str) -> str:
    return f"array_contains(technologies.technology, {literal(technology)})"


ALL_PAGES = Lens("all", "true")

LENSES = (
    ALL_PAGES,
    Lens("top1k", "rank <= 1000"),
    Lens("top10k", "rank <= 10000"),
    Lens("top100k", "rank <= 100000"),
    Lens("top1m", "rank <= 1000000"),
    Lens("drupal", _uses_technology("Drupal")),
    Lens("magento", _uses_technology("Magento")),
    Lens("wordpress", _uses_technology("WordPress")),
)


def matching_lenses(lenses: Sequence[Lens] = LENSES) -> str:
    """Build an array of the lens names that a page matches, so all lenses share a single scan."""
    lens_exprs = ", ".join(
        f"if({lens.condition}, {literal(lens.name)}, '')" for lens in lenses
    )
    return f"array_remove(array({lens_exprs}), '')"
