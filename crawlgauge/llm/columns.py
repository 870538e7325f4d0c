"""SQL expressions shared across operators."""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

DOC_ID = "bigint(doc_id) AS doc_id"

# Text sanitized for Python UDFs: nulls become empty strings and invalid UTF-8 is replaced with U+FFFD.
TEXT = "nvl(make_valid_utf8(string(text)), '')"


def ascii_lower(text_expr: str) -> str:
    """Build SQL that lowercases only A-Z. Pure ASCII text uses ``lower``, which is equivalent and much faster."""
    return (
        f"if(octet_length({text_expr}) = length({text_expr}), lower({text_expr}), "
        f"translate({text_expr}, '{ascii_uppercase}', '{ascii_lowercase}'))"
    )


def long_array_literal(values: Iterable[int]) -> str:
    """Build SQL for a constant, non-empty bigint array. The values parse as one token regardless of length."""
    return f"cast(split('{','.join(map(str, values))}', ',') AS array<bigint>)"
