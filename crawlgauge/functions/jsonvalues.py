"""Extract typed values from schemaless JSON strings.

A string column is parsed once into a variant (``with_parsed_json``) and then read by path (``document``)::

    with_parsed_json(pages, "summary").selectExpr(document("summary")["bytesTotal"].number())

Crawl agents may quote numbers, omit keys and truncate documents, so there are three numeric
accessors: ``strict_number`` fails on a type mismatch, ``number`` returns null instead, and
``lax_number`` also accepts quoted numbers. All three return null for invalid JSON of any length.

Strings, keys and numbers may have any length, and documents any depth. In documents nested 1,000 levels deep,
paths resolve only to ``jsontext.MAX_PARSE_DEPTH``; deeper content remains in the JSON text of its ancestors.
Valid JSON is never treated as invalid: a document that exceeds the 128 MB variant limit fails the job.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import Self

from crawlgauge.functions import jsontext
from crawlgauge.functions.literals import is_in, literal

_NUMBER_PATTERN = rf"\A{jsontext.NUMBER}\z"
_UTC_TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"


@dataclass(frozen=True)
class Scalar:
    """Accessor for a single value at a variant path. Index by key for nested fields; dots in keys are literal."""

    variant: str
    path: str = "$"

    def __getitem__(self, key: str) -> Self:
        return replace(self, path=f'{self.path}["{key}"]')

    def cast(self, data_type: str = "variant") -> str:
        """Cast the value to a Spark type; incompatible parts become null. For maps, see ``Json``."""
        return f"try_variant_get({self.variant}, {literal(self.path)}, '{data_type}')"

    def number(self) -> str:
        """Return the value as a double if it is a JSON number, otherwise null."""
        return f"try_cast({self._written()} AS double)"

    def strict_number(self) -> str:
        """Like ``number``, but fail the job on a non-null value of another type."""
        error_message = f"concat('Not a JSON number: ', {self._written()})"
        return f"CASE WHEN {self._written()} <> 'null' THEN coalesce({self.number()}, raise_error({error_message})) END"

    def lax_number(self) -> str:
        """Return the value as a double if it is a quoted or unquoted JSON number."""
        return parse_json_number(self.cast("string"))

    def whole(self) -> str:
        """Return the value as a bigint if it is an integer-valued JSON number, such as 3 or 3.0."""
        return f"CASE WHEN {self.number()} % 1 = 0 THEN {self.cast('bigint')} END"

    def text(self) -> str:
        """Return the value if it is a JSON string, otherwise null."""
        return f"CASE WHEN schema_of_variant({self.cast()}) = 'STRING' THEN {self.cast('string')} END"

    def utc_time(self) -> str:
        """Return the value as a timestamp if it is a valid time in YYYY-MM-DDTHH:MM:SSZ format."""
        return f"try_cast(regexp_extract({self.cast('string')}, {literal(_UTC_TIMESTAMP_PATTERN)}, 0) AS timestamp)"

    def reads_as(self, *values: str) -> str:
        """Check whether the value, cast to a string, is in ``values``; null if it is missing or null."""
        return is_in(self.cast("string"), values)

    def is_written(self, json_literals: Iterable[str]) -> str:
        """Check whether the value, serialized as compact JSON, is in ``json_literals``; null if it is missing."""
        return is_in(self._written(), json_literals)

    def is_true(self) -> str:
        """Check whether the value is the JSON boolean true. Never returns null."""
        return f"({self._written()} <=> 'true')"

    def is_scalar(self) -> str:
        """Check whether the value is a number, boolean or string. Never returns null."""
        return f"coalesce(left({self._written()}, 1) NOT IN ('n', '[', '{{'), false)"

    def _written(self) -> str:
        return f"to_json({self.cast()})"


class Json(Scalar):
    """Accessor for a path in a full document. Reading keys requires this, as only the root stores long keys."""

    def compact(self) -> str:
        """Return the value as minified JSON, or null if it is missing."""
        return jsontext.restore_text(self._written(), self.variant)

    def lax_text(self) -> str:
        """Return strings unchanged and serialize other non-null values as JSON."""
        return jsontext.restore_text(self.cast("string"), self.variant)

    def elements(self) -> str:
        """Return an array's elements as variants, or null for any other type."""
        return self.cast("array<variant>")

    def members(self, value_type: str = "variant") -> str:
        """Return an object as a map, or null for any other type."""
        members = self.cast(f"map<string,{value_type}>")
        return self._if_long_keys(self._with_long_keys(members), members)

    def keys(self) -> str:
        """Return an object's keys, or null for any other type."""
        return f"map_keys({self.members()})"

    def records(self) -> str:
        """Convert an array's objects to maps of ``lax_text`` values; other elements become null."""
        records = self.cast("array<map<string,string>>")
        restored_record = f"transform_values(record, (key, text) -> {jsontext.restore_text('text', self.variant)})"
        return self._if_long_keys(
            f"transform({records}, record -> {self._with_long_keys(restored_record)})",
            records,
        )

    def _if_long_keys(self, restored_expr: str, default_expr: str) -> str:
        return f"if({jsontext.may_have_long_keys(self.variant)}, {restored_expr}, {default_expr})"

    def _with_long_keys(self, map_expr: str) -> str:
        return f"transform_keys({map_expr}, (key, value) -> {jsontext.restore_key('key', self.variant)})"


def parsing_steps(column: str, fail_beyond_limits: bool = True) -> tuple[str, str, str]:
    """Return select expressions that, applied in order, parse a string column or struct field for ``document``."""
    variant = document(column).variant
    text_col = f"{variant}_text"
    unchecked_col = f"{variant}_unchecked"
    fallback = jsontext.parse_slow_path(text_col, any_depth=fail_beyond_limits)
    if fail_beyond_limits:
        error_message = f"concat('{column} holds JSON beyond the limits of the parser: ', left({text_col}, 200))"
        fallback = f"coalesce({fallback}, raise_error({error_message}))"
    validated = f"""CASE
        WHEN {jsontext.has_sentinel(unchecked_col)} THEN {unchecked_col}
        WHEN {jsontext.is_valid_json(text_col)} THEN {fallback} END"""
    return (
        f"{column} AS {text_col}",
        f"{jsontext.parse_fast_path(text_col)} AS {unchecked_col}",
        f"{validated} AS {variant}",
    )


def document(column: str) -> Json:
    """Return the root accessor for a JSON column parsed by ``with_parsed_json``."""
    return Json(f"{column.replace('.', '_')}_parsed", "$[0]")


def has_content(column: str) -> str:
    """Check whether a parsed column contains valid JSON other than an empty object. Never returns null."""
    is_non_empty = f"trim(LEADING ' \\t\\r\\n{{}}' FROM {column}) <> ''"
    return f"({document(column).variant} IS NOT NULL AND {is_non_empty})"


def parse_json_number(text: str) -> str:
    """Parse a string in JSON number format as a double, returning null for any other string."""
    return f"CAST(nullif(regexp_extract({text}, {literal(_NUMBER_PATTERN)}, 0), '') AS double)"
