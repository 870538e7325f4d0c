"""Convert Python values to Spark SQL literals and expressions."""

from collections.abc import Iterable, Mapping
from datetime import date

Value = str | int | float | date


def literal(value: Value) -> str:
    """Format a value as a SQL literal, safely escaping any string."""
    if isinstance(value, str):
        # The parser would expand ${...} as a variable, even inside quotes.
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, float):
        return f"{value!r}D"
    return str(value)


def array_of(values: Iterable[Value]) -> str:
    """Build an array literal."""
    return f"array({', '.join(map(literal, values))})"


def is_in(expression: str, values: Iterable[Value]) -> str:
    """Build an IN predicate, or ``false`` if ``values`` is empty."""
    in_list = ", ".join(map(literal, values))
    return f"{expression} IN ({in_list})" if in_list else "false"


def struct_of(fields: Mapping[str, str]) -> str:
    """Build a struct from a mapping of field names to expressions."""
    pairs = ", ".join(
        f"{literal(name)}, {expression}" for name, expression in fields.items()
    )
    return f"named_struct({pairs})"


def aliased(columns: Mapping[str, str]) -> list[str]:
    """Alias each expression with its column name, for use in ``selectExpr``."""
    return [f"{expression} AS `{name}`" for name, expression in columns.items()]


def let(body: str, /, **values: str) -> str:
    """Bind each name to its value in ``body``, evaluating it once. Later bindings may reference earlier ones."""
    for name, value in reversed(values.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body
