"""Numeric SQL helpers shared by the metrics."""


def positive_or_null(value: str) -> str:
    """Return the value if it is positive, otherwise null."""
    return f"CASE WHEN {value} > 0 THEN {value} END"


def non_negative_or_null(value: str) -> str:
    """Replace negative values with null, since crawl agents report -1 for missing measurements."""
    return f"CASE WHEN {value} >= 0 THEN {value} END"


def bin_label(value: str, width: int, label_step: int = 1) -> str:
    """Return the value's bin label, for bins of size ``width`` with labels ``label_step`` apart."""
    return f"floor({value} / {width}) * {label_step}D"


def percent(numerator: str, denominator: str, decimals: int) -> str:
    """Compute a percentage rounded half up, or null if ``denominator`` is zero."""
    return f"round(try_divide(100D * {numerator}, {denominator}), {decimals})"
