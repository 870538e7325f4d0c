"""Registry of the reports to publish and the lenses to publish them for."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from crawlgauge.functions.lenses import LENSES, Lens
from crawlgauge.metrics import builtin
from crawlgauge.metrics.observations import SOURCES
from crawlgauge.metrics.reports import (
    HISTOGRAM,
    KINDS,
    TIMESERIES,
    DistinctShare,
    Histogram,
    Percentiles,
    Report,
    Share,
)

# Metric and lens names are used in folder, file and column names.
_NAME_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9_]*")

# A declaration's kind and expression field determine its report class.
_REPORT_CLASSES = {
    HISTOGRAM: {"bin": Histogram},
    TIMESERIES: {"value": Percentiles, "hits": Share, "hit": DistinctShare},
}


def _validate_kind(kind: str) -> None:
    if kind not in KINDS:
        raise ValueError(f"A report is a histogram or a timeseries, not {kind!r}")


def _validate_names(label: str, names: Sequence[str]) -> None:
    for name in names:
        if not _NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"The {label} name {name!r} is not made of letters and digits"
            )
    duplicates = [
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ]
    if duplicates:
        raise ValueError(f"Declared twice as a {label}: {', '.join(duplicates)}")


@dataclass(frozen=True)
class Registry:
    """A validated collection of reports and lenses. Every report is published for every lens."""

    reports: tuple[Report, ...] = builtin.REPORTS
    lenses: tuple[Lens, ...] = LENSES

    def __post_init__(self) -> None:
        if not self.reports or not self.lenses:
            raise ValueError("A registry needs at least one report and one lens")
        for report in self.reports:
            _validate_kind(report.kind)
        for kind in KINDS:
            _validate_names(
                kind, [report.metric for report in self.reports if report.kind == kind]
            )
        _validate_names("lens", [lens.name for lens in self.lenses])

    def extended(
        self, reports: Iterable[Report] = (), lenses: Iterable[Lens] = ()
    ) -> Registry:
        """Return a copy of this registry with additional reports and lenses."""
        return Registry((*self.reports, *reports), (*self.lenses, *lenses))

    def only(self, metrics: Sequence[str], kind: str | None = None) -> Registry:
        """Return a copy filtered to the given metrics and, optionally, to one report kind."""
        selected = [
            r for r in self.reports if r.metric in metrics and kind in (None, r.kind)
        ]
        unknown = set(metrics) - {report.metric for report in selected}
        if unknown:
            raise ValueError(f"No such report: {', '.join(sorted(unknown))}")
        return Registry(tuple(selected), self.lenses)

    def with_declarations(self, declarations: Mapping[str, Any]) -> Registry:
        """Return a copy extended from a config mapping, such as a parsed JSON file.

        ``reports`` lists arguments for ``build_report`` and ``lenses`` maps names to conditions.
        """
        return self.extended(
            (build_report(**report) for report in declarations.get("reports", ())),
            (Lens(*lens) for lens in declarations.get("lenses", {}).items()),
        )


def build_report(
    metric: str, kind: str, source: str = "pages", **fields: Any
) -> Report:
    """Build a report from config values, passing ``fields`` to the matching report class."""
    _validate_kind(kind)
    if source not in SOURCES:
        raise ValueError(f"The source of {metric} must be one of {', '.join(SOURCES)}")
    for expression_field, report_class in _REPORT_CLASSES[kind].items():
        if expression_field in fields:
            return report_class(metric, source=SOURCES[source], **fields)
    raise ValueError(
        f"The {kind} {metric} needs one of: {', '.join(_REPORT_CLASSES[kind])}"
    )
