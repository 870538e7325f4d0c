"""SQL expressions for assessing Web Vitals from field data.

Each measure has three visit shares: good, needs improvement and poor. They add up to the device's
share of the origin's visits rather than to 1, so they are normalized by their sum.
"""

# An origin is rated good if at least 75% of visits are good, and poor if at least 25% are poor.
GOOD_SHARE = 0.75
POOR_SHARE = 0.25

CLIENTS = ("desktop", "mobile")

# Tablets and unknown devices have no corresponding crawl client.
IS_CRAWLED_DEVICE = "device IN ('desktop', 'phone')"


def client_for_device(device: str) -> str:
    """Map a field data device type to its crawl client."""
    return f"if({device} = 'desktop', 'desktop', 'mobile')"


def share_columns(measure: str) -> tuple[str, ...]:
    """Return the column names for a measure's good, needs-improvement and poor shares."""
    prefixes = (
        ("small", "medium", "large") if measure == "cls" else ("fast", "avg", "slow")
    )
    return tuple(f"{prefix}_{measure}" for prefix in prefixes)


def _total(measure: str) -> str:
    return " + ".join(share_columns(measure))


def is_measured(measure: str) -> str:
    """Check whether any visits were measured; null if a share is missing."""
    return f"({_total(measure)} > 0)"


def is_good(measure: str) -> str:
    """Check whether the good share is at least ``GOOD_SHARE``; null if a share is missing or all are zero."""
    return (
        f"(try_divide({share_columns(measure)[0]}, {_total(measure)}) >= {GOOD_SHARE})"
    )


def is_poor(measure: str) -> str:
    """Check whether the poor share is at least ``POOR_SHARE``; null if a share is missing or all are zero."""
    return (
        f"(try_divide({share_columns(measure)[-1]}, {_total(measure)}) >= {POOR_SHARE})"
    )


def passes_core_vitals(responsiveness_measure: str, interaction_col: str) -> str:
    """Check whether LCP, CLS and the given responsiveness measure are all rated good.

    Many sites have no user interactions, so responsiveness passes when ``interaction_col`` is null.
    """
    is_responsive = f"({is_good(responsiveness_measure)} OR {interaction_col} IS NULL)"
    return f"({is_good('lcp')} AND {is_good('cls')} AND {is_responsive})"
