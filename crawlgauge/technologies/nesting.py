"""Aggregates that pivot desktop and mobile cube cells into the nested structures served by the API."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from crawlgauge.functions.literals import literal, struct_of
from crawlgauge.functions.vitals import CLIENTS
from crawlgauge.technologies.cube import COLUMN_TYPES, MEDIAN_BYTES, MEDIAN_SCORES


@dataclass(frozen=True)
class NestedAggregate:
    """An aggregate expression (``sql``) that combines both clients' cube ``columns`` into one value of ``type``."""

    columns: tuple[str, ...]
    type: str
    sql: str


def _client_value_sql(client: str, column: str) -> str:
    return f"max(if(client = '{client}', {column}, NULL))"


def _nest_named_entries(
    entries: Mapping[str, Mapping[str, str]], clients: Sequence[str] = CLIENTS
) -> NestedAggregate:
    """Build an aggregate that returns an array of named entries, each with a struct of cube columns per client.

    A client with no cube cell is null in every entry.
    """

    def client_struct_sql(client: str, fields: Mapping[str, str]) -> str:
        struct_sql = struct_of(
            {
                field: _client_value_sql(client, column)
                for field, column in fields.items()
            }
        )
        return f"if(bool_or(client = '{client}'), {struct_sql}, NULL)"

    entry_structs = (
        struct_of(
            {
                "name": literal(name),
                **{client: client_struct_sql(client, fields) for client in clients},
            }
        )
        for name, fields in entries.items()
    )
    first_entry = next(iter(entries.values()))
    field_types = ", ".join(
        f"{field}: {COLUMN_TYPES[column]}" for field, column in first_entry.items()
    )
    client_types = ", ".join(f"{client}: struct<{field_types}>" for client in clients)
    return NestedAggregate(
        columns=tuple(
            column for fields in entries.values() for column in fields.values()
        ),
        type=f"array<struct<name: string, {client_types}>>",
        sql=f"array({', '.join(entry_structs)})",
    )


def _audit_pass_map_sql(client: str) -> str:
    to_map_entry = (
        "audit -> struct(struct(audit.category, audit.id), audit.pass_origins)"
    )
    return f"map_from_entries(transform(nvl({_client_value_sql(client, 'audits')}, array()), {to_map_entry}))"


ORIGINS = NestedAggregate(
    columns=("origins",),
    type="struct<desktop: bigint, mobile: bigint>",
    sql=struct_of(
        {
            client: f"nvl({_client_value_sql(client, 'origins')}, 0)"
            for client in CLIENTS
        }
    ),
)

VITALS = _nest_named_entries(
    {
        "overall": {"good_number": "good_cwv", "tested": "eligible_cwv"},
        **{
            name: {
                "good_number": f"good_{name.lower()}",
                "tested": f"any_{name.lower()}",
            }
            for name in ("LCP", "CLS", "FID", "FCP", "TTFB", "INP")
        },
    }
)

LAB_SCORES = _nest_named_entries(
    {
        column.removeprefix("median_score_"): {"median_score": column}
        for column in MEDIAN_SCORES
    }
)

PAGE_WEIGHT = _nest_named_entries(
    {
        column.removeprefix("median_bytes_"): {"median_bytes": column}
        for column in MEDIAN_BYTES
    },
    clients=("mobile", "desktop"),
)

AUDITS = NestedAggregate(
    columns=("audits",),
    type="""array<struct<category: string, id: string,
        mobile: struct<pass_origins: bigint>, desktop: struct<pass_origins: bigint>>>""",
    sql=f"""sort_array(map_values(map_zip_with({_audit_pass_map_sql("mobile")}, {_audit_pass_map_sql("desktop")},
        (audit, mobile, desktop) -> struct(
            audit.category,
            audit.id,
            struct(nvl(mobile, 0) AS pass_origins) AS mobile,
            struct(nvl(desktop, 0) AS pass_origins) AS desktop))))""",
)
