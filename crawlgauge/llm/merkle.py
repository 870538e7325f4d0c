"""Merkle manifest of a corpus: a root hash that commits to every document, and an inclusion proof for each.

Each source has a tree over its documents in id order, and a tree over those subroots gives the root.
A node is the lowercase hex SHA-256 of the concatenated hex digests of up to 16 children.

Documents are never sorted, and their texts are never shuffled. A bitmap index provides each leaf's rank.
Dividing the rank by 16 gives the key of its run (a group of siblings), and the remainder gives its slot, so
each level is one aggregation over a sixteenth of the previous level's rows. Proofs are built top-down, one
run at a time. No step has more than 16 rows per key, regardless of source size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from crawlgauge.llm.rank_index import RankIndex
from crawlgauge.operators.frames import aggregate, union_all
from crawlgauge.operators.spread import with_running_totals
from crawlgauge.sources.scratch import Scratch
from crawlgauge.sources.store import Store

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 16

# Encode the source as a non-null key that preserves sort order: null first, then by UTF-8 bytes.
_GROUP_EXPR = "coalesce('+' || string(source), '') AS group"
_SOURCE_EXPR = "if(group = '', NULL, substring(group, 2)) AS source"

# A slot's proof is the step to its run's hash (omitted for a single-node tree), followed by the run's proof.
_SLOT_PROOF_EXPR = f"""concat(if(lone, array(), array(named_struct(
    'left', concat_ws('', slice(slots, 1, slot)),
    'right', concat_ws('', slice(slots, slot + 2, {FAN_OUT}))))), proof)"""


@dataclass(frozen=True)
class Manifest:
    """The Merkle trees of a corpus, as DataFrames. A new manifest is stored only in scratch space until saved.

    Attributes:
        root: Root hash of the corpus, or None if the corpus is empty.
        subroots: One row per ``source``, with its number of ``documents`` and its ``subroot``.
        runs: One row per run of sibling leaves, with its ``slots``, ``subroot`` and ``proof``.
    """

    root: str | None
    subroots: DataFrame
    runs: DataFrame
    index: RankIndex
    fields: Sequence[str]

    def save(self, folder: str) -> None:
        """Write the manifest to a new folder. The root is written last, so a partial write cannot be loaded."""
        tables = dict(
            subroots=self.subroots,
            runs=self.runs,
            words=self.index.words,
            crowded=self.index.crowded,
        )
        table_names = [name for name, df in tables.items() if df is not None]
        for name in table_names:
            tables[name].write.parquet(f"{folder}/{name}")
        Store(self.runs.sparkSession, folder).note(
            "manifest", dict(root=self.root, fields=self.fields, tables=table_names)
        )

    @staticmethod
    def load(spark: SparkSession, folder: str) -> Manifest:
        metadata = Store(spark, folder).recall("manifest")
        if metadata is None:
            raise LookupError(f"No manifest has been saved at {folder}")
        tables = {
            name: spark.read.parquet(f"{folder}/{name}") for name in metadata["tables"]
        }
        index = RankIndex(tables["words"], tables.get("crowded"))
        return Manifest(
            metadata["root"],
            tables["subroots"],
            tables["runs"],
            index,
            metadata["fields"],
        )

    def missing(self, docs_df: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and ``source`` of entries missing from ``docs_df``, which ``audit`` cannot detect.

        Only those two columns are read. A duplicate or null id is listed once, and only if all its rows are missing.
        """
        missing_df = self.index.absent(
            docs_df.selectExpr(_GROUP_EXPR, "bigint(doc_id) AS id")
        )
        return missing_df.selectExpr("id AS doc_id", _SOURCE_EXPR)

    def audit(self, docs_df: DataFrame) -> DataFrame:
        """Verify any set of documents against the manifest, returning one row per document.

        Returns ``doc_id`` and ``source``; the manifest's matching ``leaf`` with its ``subroot``, ``root`` and
        ``proof``; the ``folded_root`` recomputed from the given document; and ``verified``, true if the roots
        match. A proof lists the ``left`` and ``right`` sibling hashes at each level, from the leaf up.

        A document with an unknown (source, id) key has no leaf or proof, and is not verified. One with a
        duplicate id is compared with the first leaf that matches its hash, or else the first leaf for that id.
        """
        located_df = _assign_runs_and_slots(
            self.index.locate(_hash_leaves(docs_df, self.fields))
        )
        root_expr = f"'{self.root}'" if self.root else "string(NULL)"
        # Salt the null join keys of unknown documents with values that never match, to avoid skew.
        return (
            located_df.selectExpr(
                "* EXCEPT (run)",
                "coalesce(run, -1 - pmod(xxhash64(tie), 1000000)) AS run",
            )
            .join(self.runs, ["group", "run"], "left")
            .selectExpr("*", f"{_SLOT_PROOF_EXPR} AS path", f"{root_expr} AS root")
            .selectExpr("*", f"{fold('tie', 'path')} AS folded_root")
            .selectExpr(
                "id AS doc_id",
                _SOURCE_EXPR,
                "slots[slot] AS leaf",
                "subroot",
                "root",
                "path AS proof",
                "folded_root",
                "(folded_root = root) IS TRUE AS verified",
            )
        )


def build_manifest(
    docs_df: DataFrame, scratch: Scratch, fields: Sequence[str] = LEAF_FIELDS
) -> Manifest:
    """Build a manifest over the ``fields`` of every row. Requires a ``source`` and an integer ``doc_id``.

    Any field may be null, which hashes differently from an empty string; texts are hashed in full. The
    null source sorts first, as do null ids within a source. Every row is a leaf, and rows with duplicate
    ids are ordered by hash. Empty input has no root. Other columns are ignored.
    """
    leaves_df = scratch.keep_compact(_hash_leaves(docs_df, fields), "leaves")
    index = RankIndex.build(leaves_df, scratch)
    source_trees = _MerkleForest.grow(
        index.enumerate(leaves_df).withColumnRenamed("tie", "node"), scratch
    )

    ranked_df = with_running_totals(
        source_trees.tops.selectExpr("*", "1L AS n"), [], ["group"], ["n"], scratch
    )
    subroots_df = scratch.keep(
        ranked_df.selectExpr("group", "node", "n_before AS rank", "n_total AS size"),
        "subroots",
    )
    corpus_leaves_df = subroots_df.selectExpr(
        "group AS member", "'' AS group", "node", "rank", "size"
    )
    corpus_tree = _MerkleForest.grow(corpus_leaves_df, scratch)
    root_row = corpus_tree.tops.first()

    empty_proof_expr = "CAST(array() AS array<struct<left: string, right: string>>)"
    corpus_runs_df = corpus_tree.lowest_runs(
        corpus_tree.tops.selectExpr(
            "group", "node AS subroot", f"{empty_proof_expr} AS proof"
        )
    )
    subroot_proofs_df = (
        _assign_runs_and_slots(corpus_leaves_df)
        .join(corpus_runs_df, ["group", "run"])
        .selectExpr(
            "member AS group", "node AS subroot", f"{_SLOT_PROOF_EXPR} AS proof"
        )
    )
    doc_counts_df = index.words.where("before = 0").selectExpr(
        "group", "size AS documents"
    )
    sources_df = subroots_df.join(doc_counts_df, "group").selectExpr(
        _SOURCE_EXPR, "documents", "node AS subroot"
    )
    return Manifest(
        root_row and root_row.node,
        sources_df,
        source_trees.lowest_runs(scratch.keep(subroot_proofs_df, "proofs")),
        index,
        fields,
    )


def leaf_hash_sql(fields: Sequence[str] = LEAF_FIELDS) -> str:
    """Return SQL that hashes a row, encoding each field as ``<UTF-8 byte length>:<value>``, or ``-`` if null."""
    field_exprs = (f"string(`{name}`)" for name in fields)
    length_prefixed = ", ".join(
        f"coalesce(octet_length({expr}) || ':' || {expr}, '-')" for expr in field_exprs
    )
    return f"sha2(concat({length_prefixed}), 256)"


def fold(leaf_expr: str, proof_expr: str) -> str:
    """Return SQL that recomputes the root from a leaf and its proof, without needing the manifest."""
    return f"aggregate({proof_expr}, {leaf_expr}, (node, step) -> sha2(concat(step.left, node, step.right), 256))"


def _hash_leaves(docs_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    return docs_df.selectExpr(
        _GROUP_EXPR, "bigint(doc_id) AS id", f"{leaf_hash_sql(fields)} AS tie"
    )


def _assign_runs_and_slots(nodes_df: DataFrame) -> DataFrame:
    return nodes_df.selectExpr(
        "*", f"rank div {FAN_OUT} AS run", f"int(rank % {FAN_OUT}) AS slot"
    )


@dataclass(frozen=True)
class _MerkleForest:
    """One tree per group. Each level has ``slots`` and a ``node`` per ``run``; ``size`` is the group's run count."""

    levels: list[DataFrame]

    @staticmethod
    def grow(nodes_df: DataFrame, scratch: Scratch) -> _MerkleForest:
        """Build the trees bottom-up from rows of ``node``, ``group``, ``rank`` in the group and group ``size``."""
        levels, max_width = [], None
        while max_width is None or max_width > 1:
            slot_map_expr = "map_from_entries(collect_list(struct(slot, node)))"
            runs_df = aggregate(
                _assign_runs_and_slots(nodes_df),
                ["run", "group", "size"],
                keyed=slot_map_expr,
            ).selectExpr(
                "*",
                "transform(sequence(0, size(keyed) - 1), slot -> keyed[slot]) AS slots",
                "size = 1 AS lone",
            )
            hash_expr = "if(lone, slots[0], sha2(concat_ws('', slots), 256)) AS node"
            level_df = runs_df.selectExpr(
                "group",
                "run",
                "slots",
                "lone",
                hash_expr,
                f"(size - 1) div {FAN_OUT} + 1 AS size",
            )
            levels.append(scratch.keep(level_df, "level"))
            max_width = (
                -(-max_width // FAN_OUT)
                if max_width
                else levels[0].selectExpr("nvl(max(size), 0)").first()[0]
            )
            nodes_df = (
                levels[-1]
                .where("size > 1")
                .selectExpr("group", "run AS rank", "node", "size")
            )
        return _MerkleForest(levels)

    @property
    def tops(self) -> DataFrame:
        """The root ``node`` of each ``group``."""
        return union_all(
            level_df.where("size = 1").select("group", "node")
            for level_df in self.levels
        )

    def lowest_runs(self, root_proofs_df: DataFrame) -> DataFrame:
        """Return the leaf-level runs with their ``subroot`` and ``proof``, given those of each group's root."""

        def propagate_proofs(
            parents_df: DataFrame | None, level_df: DataFrame
        ) -> DataFrame:
            columns = ["group", "run", "slots", "lone", "subroot", "proof"]
            root_runs_df = (
                level_df.where("size = 1")
                .join(root_proofs_df, "group")
                .select(*columns)
            )
            if parents_df is None:
                return root_runs_df
            children_df = parents_df.selectExpr(
                "*", "explode(sequence(0, size(slots) - 1)) AS slot"
            ).selectExpr(
                "group",
                f"run * {FAN_OUT} + slot AS run",
                "subroot",
                f"{_SLOT_PROOF_EXPR} AS proof",
            )
            return root_runs_df.union(
                level_df.join(children_df, ["group", "run"]).select(*columns)
            )

        return reduce(propagate_proofs, reversed(self.levels), None)
