"""Remove boilerplate by deduplicating long lines that appear in many documents.

Aggregations and joins use only line hashes and positions. Each full text is shuffled at most once,
to join it with the line positions to drop. Everything runs inside the JVM.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import btrim, col, expr, lit

from crawlgauge.llm.columns import ascii_lower
from crawlgauge.operators.frames import aggregate
from crawlgauge.operators.spread import salted_join
from crawlgauge.sources.scratch import Scratch

_LINES = r"split(nvl(string(document.text), ''), '\n')"
_WHITE_SPACE = " \t\n\v\f\r"


def dedup_lines(
    docs: DataFrame, scratch: Scratch, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Return each row as a ``document`` struct with deduplicated text, plus ``n_lines`` and ``n_dropped``.

    Lines are normalized by trimming ASCII whitespace and lowercasing A-Z. A normalized line of at least
    ``min_length`` code points that appears in at least ``min_documents`` distinct documents is dropped
    from all but the one with the highest id, which keeps every occurrence.

    Null or empty text counts as one empty line and is unchanged. If every line is dropped, the text becomes
    empty. Rows with the same id count as one document, but all are returned. Rows with a null id do not
    count towards the threshold, but still have duplicate lines dropped. Texts are never truncated, empty
    input produces no rows, and other columns pass through inside ``document`` regardless of their names.
    """
    keyed_docs = docs.selectExpr(
        "doc_id", "xxhash64(string(text)) AS version", "struct(*) AS document"
    )
    lines = scratch.keep(_hash_lines(keyed_docs, min_length), "lines")
    duplicate_keys = aggregate(
        lines, ["key"], documents="count(DISTINCT doc_id)", keeper="max(doc_id)"
    ).where(f"documents >= {min_documents}")
    duplicate_keys = scratch.keep(duplicate_keys.drop("documents"), "repeated-lines")
    dropped_lines = salted_join(
        lines, duplicate_keys, ["key"], "doc_id, position"
    ).where("NOT doc_id <=> keeper")
    dropped_positions = aggregate(
        dropped_lines, ["doc_id", "version"], lost="collect_set(position)"
    ).toDF("loser", "its_version", "lost")
    return _reassemble_documents(
        keyed_docs.join(
            dropped_positions,
            expr("doc_id <=> loser AND version = its_version"),
            "left",
        )
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Hash each long line to a 128-bit ``key``, making collisions negligible even for a trillion lines."""
    return (
        docs.selectExpr(
            "doc_id", "version", f"posexplode({_LINES}) AS (position, line)"
        )
        .withColumn("line", btrim("line", lit(_WHITE_SPACE)))
        .where(f"length(line) >= {min_length}")
        .selectExpr(
            "doc_id", "version", "position", f"unhex(md5({ascii_lower('line')})) AS key"
        )
    )


def _reassemble_documents(docs: DataFrame) -> DataFrame:
    remaining_lines = "transform(array_except(sequence(0, size(lines) - 1), lost), position -> lines[position])"
    text = expr(
        rf"if(lost IS NULL, string(document.text), array_join({remaining_lines}, '\n'))"
    )
    return docs.selectExpr("document", "lost", f"{_LINES} AS lines").select(
        col("document").withField("text", text).alias("document"),
        expr("bigint(size(lines)) AS n_lines"),
        expr("bigint(nvl(array_size(lost), 0)) AS n_dropped"),
    )
