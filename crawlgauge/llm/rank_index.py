"""Rank ids within their group using bitmaps instead of a sort.

Each group's ids form a sparse bitmap of 64-bit words, where only non-empty words are stored. Tasks build
partial words from their own rows, and Spark merges them with bitwise OR. A popcount directory stores the
number of ids before each word, so an id's rank is that prefix count plus the popcount of the lower bits of
its word (Jacobson 1989). The directory is a radix tree over word indices, with as many levels as the id
range requires. No node has more than 65,536 children, so even a very large group is spread over many tasks.

A bitmap cannot represent duplicate or null ids, so the rows of words that contain them are stored in a
separate overflow table, ``crowded``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, shiftright

from crawlgauge.operators.frames import aggregate
from crawlgauge.operators.spread import with_running_totals, salted_join
from crawlgauge.sources.scratch import Scratch

_RADIX_BITS = 16

# Null ids map to a sentinel word that sorts just before the word of the smallest long.
_NULL_WORD = -(2**57) - 1
_WORD_EXPR = f"coalesce(shiftright(id, 6), {_NULL_WORD}) AS word"
_BIT_MASK_EXPR = "coalesce(shiftleft(1L, int(id & 63)), 0L)"
_LOWER_BITS_MASK_EXPR = "~shiftleft(-1L, int(id & 63))"


@dataclass(frozen=True)
class RankIndex:
    """A rank index over rows with a non-null ``group``, a long ``id`` and a tiebreaker ``tie`` for equal ids.

    Attributes:
        words: One row per group and word, with its ``bits``, the row count ``before`` it and the group's ``size``.
        crowded: Overflow table for words with duplicate or null ids. One row per group, id and tie, with its
            row count (``copies``) and ``offset`` within the word.
    """

    words: DataFrame
    crowded: DataFrame | None

    @staticmethod
    def build(df: DataFrame, scratch: Scratch) -> RankIndex:
        bitmaps = aggregate(
            df.selectExpr("*", _WORD_EXPR),
            ["group", "word"],
            bits=f"bit_or({_BIT_MASK_EXPR})",
            rows="count(*)",
        )
        with_surplus = bitmaps.selectExpr(
            "group", "word", "bits", "rows - bit_count(bits) AS surplus"
        )
        words = scratch.keep(with_surplus, "words")
        min_word, max_word, max_surplus = words.selectExpr(
            "nvl(min(word), 0)", "nvl(max(word), 0)", "max(surplus)"
        ).first()
        nodes = words.selectExpr(
            "*", f"word - ({min_word}L) AS node", "bit_count(bits) + surplus AS count"
        )
        directory = _with_prefix_counts(
            nodes, (max_word - min_word).bit_length(), scratch
        ).drop("node", "count")
        return RankIndex(
            scratch.keep(directory, "directory"),
            _build_duplicate_id_index(df, words, scratch) if max_surplus else None,
        )

    def locate(self, df: DataFrame) -> DataFrame:
        """Add each row's zero-based ``rank`` (nulls first) and its group's ``size``. Unknown ids get a null rank.

        For a duplicate id, a row gets the lowest rank with a matching ``tie``, falling back to the id's lowest rank.
        """
        join_keys = ["group", "word"]
        df = df.selectExpr("*", _WORD_EXPR)
        offset_expr = f"if(bits & {_BIT_MASK_EXPR} <> 0, bit_count(bits & {_LOWER_BITS_MASK_EXPR}), NULL)"
        if self.crowded is None:
            joined = df.join(self.words, join_keys, "left")
        else:
            joined = salted_join(df, self.words, join_keys, "tie", "left").selectExpr(
                "*", f"{_BIT_MASK_EXPR} AS bit"
            )
            tie_offsets = self.crowded.select(*join_keys, "bit", "tie", "offset")
            joined = joined.join(tie_offsets, [*join_keys, "bit", "tie"], "left")
            id_offsets = aggregate(
                self.crowded, [*join_keys, "bit"], first_offset="min(offset)"
            )
            joined = salted_join(joined, id_offsets, [*join_keys, "bit"], "tie", "left")
            offset_expr = (
                f"if(surplus > 0, coalesce(offset, first_offset), {offset_expr})"
            )
        return joined.selectExpr(
            *df.columns[:-1], f"before + {offset_expr} AS rank", "size"
        )

    def absent(self, df: DataFrame) -> DataFrame:
        """Return the indexed ``group`` and ``id`` pairs that are missing from ``df``, using a bitmap AND NOT."""
        seen_bitmaps = aggregate(
            df.selectExpr("*", _WORD_EXPR),
            ["group", "word"],
            seen=f"bit_or({_BIT_MASK_EXPR})",
        )
        words = self.words.join(seen_bitmaps, ["group", "word"], "left").selectExpr(
            "*", "bits & ~nvl(seen, 0L) AS unseen"
        )
        positions_expr = "filter(sequence(0, 63), place -> bit_get(unseen, place) = 1)"
        ids_expr = f"if(word = {_NULL_WORD}, array(bigint(NULL)), transform({positions_expr}, place -> shiftleft(word, 6) + place))"
        return words.where("unseen <> 0 OR seen IS NULL").selectExpr(
            "group", f"explode({ids_expr}) AS id"
        )

    def enumerate(self, df: DataFrame) -> DataFrame:
        """Return ``group``, ``tie``, ``rank`` and ``size`` for the indexed rows. Exact duplicates get distinct ranks."""
        join_keys = ["group", "word"]
        columns = ["group", "tie", "rank", "size"]
        if self.crowded is None:
            return self.locate(df).select(*columns)
        bitmap_ranks = RankIndex(self.words.where("surplus = 0"), None).locate(
            df.where("id IS NOT NULL")
        )
        rank_expr = (
            "explode(sequence(before + offset, before + offset + copies - 1)) AS rank"
        )
        overflow_ranks = self.crowded.join(self.words, join_keys).selectExpr(
            "*", rank_expr
        )
        return (
            bitmap_ranks.where("rank IS NOT NULL")
            .select(*columns)
            .union(overflow_ranks.select(*columns))
        )


def _with_prefix_counts(
    nodes: DataFrame, bit_width: int, scratch: Scratch
) -> DataFrame:
    """Add the exclusive prefix sum of ``count`` within each group as ``before``, and the group total as ``size``.

    Rows are ordered by ``node``, which must fit in ``bit_width`` bits.
    """
    nodes = nodes.withColumn("parent", shiftright("node", _RADIX_BITS))
    prefix_sum_expr = "sum(count) OVER (PARTITION BY group, parent ORDER BY node ROWS UNBOUNDED PRECEDING) - count"
    if bit_width <= _RADIX_BITS:
        size_expr = "sum(count) OVER (PARTITION BY group, parent) AS size"
        return nodes.selectExpr("*", f"{prefix_sum_expr} AS before", size_expr).drop(
            "parent"
        )
    parents = aggregate(
        nodes, ["group", "parent"], count="sum(count)"
    ).withColumnRenamed("parent", "node")
    parent_counts = _with_prefix_counts(
        scratch.keep(parents, "directory"), bit_width - _RADIX_BITS, scratch
    )
    joined = nodes.join(
        parent_counts.selectExpr("group", "node AS parent", "before", "size"),
        ["group", "parent"],
    )
    return joined.withColumn("before", expr(f"before + {prefix_sum_expr}")).drop(
        "parent"
    )


def _build_duplicate_id_index(
    df: DataFrame, words: DataFrame, scratch: Scratch
) -> DataFrame:
    join_keys = ["group", "word"]
    row_counts = aggregate(
        df.selectExpr("*", _WORD_EXPR), [*join_keys, "id", "tie"], copies="count(*)"
    )
    overflow = salted_join(
        row_counts, words.where("surplus > 0").select(*join_keys), join_keys, "tie"
    )
    offsets = with_running_totals(
        overflow, join_keys, ["id", "tie"], ["copies"], scratch
    ).withColumn("bit", expr(_BIT_MASK_EXPR))
    return scratch.keep(
        offsets.selectExpr(
            *join_keys, "bit", "tie", "copies", "copies_before AS offset"
        ),
        "crowded",
    )
