"""Test the Merkle manifest and its rank index against pure-Python sorting and hashing."""

import random
from hashlib import sha256
from itertools import batched, groupby

import pytest

from crawlgauge.llm.merkle import LEAF_FIELDS, Manifest, build_manifest
from crawlgauge.llm.rank_index import RankIndex
from crawlgauge.operators.frames import create_small_df
from crawlgauge.sources.scratch import Scratch
from tests.comparison import assert_same_rows, collect_rows, collect_sorted_values
from tests.llm.samples import EDGE_CASE_ROWS, with_clashing_columns


def digest(text):
    return sha256(text.encode()).hexdigest()


def leaf_of(doc):
    values = (doc[name] for name in LEAF_FIELDS)
    return digest(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def fold(node, proof):
    for step in proof:
        node = digest(step["left"] + node + step["right"])
    return node


def reference_merkle_tree(nodes):
    """Return the Merkle root of the nodes and an inclusion proof for each node."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    sibling_groups = list(batched(nodes, 16))
    root, parent_proofs = reference_merkle_tree(
        [digest("".join(siblings)) for siblings in sibling_groups]
    )
    return root, [
        [
            {
                "left": "".join(siblings[:index]),
                "right": "".join(siblings[index + 1 :]),
            },
            *proof,
        ]
        for siblings, proof in zip(sibling_groups, parent_proofs)
        for index in range(len(siblings))
    ]


def reference_manifest(docs):
    """Return the root and a mapping from each leaf hash to the subroot and proof of its first occurrence."""

    def source_key(doc):
        return doc["source"] is not None, (doc["source"] or "").encode()

    sorted_docs = sorted(
        docs,
        key=lambda doc: (
            source_key(doc),
            doc["doc_id"] is not None,
            doc["doc_id"] or 0,
            leaf_of(doc),
        ),
    )
    leaf_groups = [
        [*map(leaf_of, source_docs)]
        for _, source_docs in groupby(sorted_docs, source_key)
    ]
    subtrees = [reference_merkle_tree(leaves) for leaves in leaf_groups]
    root, subroot_proofs = reference_merkle_tree([subroot for subroot, _ in subtrees])
    proofs_by_leaf = {}
    for leaves, (subroot, proofs), subroot_proof in zip(
        leaf_groups, subtrees, subroot_proofs
    ):
        for leaf, proof in zip(leaves, proofs):
            proofs_by_leaf.setdefault(leaf, (subroot, proof + subroot_proof))
    return root, proofs_by_leaf


def make_doc(doc_id, source, text="text"):
    return dict(
        doc_id=doc_id,
        source=source,
        lang=text and "en",
        n_chars=len(text) if text else None,
        text=text,
    )


def table(spark, docs):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    return with_clashing_columns(
        create_small_df(spark, [row.values() for row in docs], schema)
    )


SOURCES = [None, "", "+", "Z", "a", "é", "\uffff", "🙂", *map(str, range(9))]
CORPORA = {
    "one_document": [make_doc(5, "a")],
    "one_source": [make_doc(n, None) for n in range(-20, 13)],
    "sizes_around_full_runs": [
        make_doc(n * 37 - 900, name)
        for name, size in zip(SOURCES, [1, 2, 15, 16, 17, 256, 257] * 3)
        for n in range(size)
    ],
    "odd_rows": [
        make_doc(doc_id, source, text)
        for doc_id, text in EDGE_CASE_ROWS
        for source in (None, "a")
    ],
}


@pytest.mark.parametrize("name", CORPORA)
def test_roots_and_proofs_match_reference_tree(spark, scratch, name):
    docs = CORPORA[name]
    manifest, (root, proofs_by_leaf) = build_manifest(
        table(spark, docs), scratch
    ), reference_manifest(docs)
    expected = [
        dict(
            doc_id=row["doc_id"],
            source=row["source"],
            leaf=leaf_of(row),
            root=root,
            folded_root=root,
            verified=True,
        )
        | dict(zip(("subroot", "proof"), proofs_by_leaf[leaf_of(row)]))
        for row in docs
    ]
    assert manifest.root == root
    assert_same_rows(collect_rows(manifest.audit(table(spark, docs))), expected)
    assert sum(collect_sorted_values(manifest.subroots, "documents")) == len(docs)


def test_saved_manifest_rejects_modified_moved_and_unknown_documents(spark, tmp_path):
    docs = [make_doc(n, "a") for n in range(0, 80, 2)] + [make_doc(1, "b", None)]
    with Scratch(spark) as scratch:
        build_manifest(table(spark, docs), scratch).save(str(tmp_path))
    manifest = Manifest.load(spark, str(tmp_path))
    audited_docs = [
        make_doc(0, "a"),
        make_doc(1, "b", ""),
        make_doc(2, "a", "Text"),
        make_doc(3, "a"),
        make_doc(4, "b"),
        make_doc(None, "a"),
        make_doc(6, "c"),
    ]
    assert collect_sorted_values(
        manifest.audit(table(spark, audited_docs)),
        "doc_id",
        "verified",
        "proof IS NOT NULL",
    ) == [
        (None, False, False),
        (0, True, True),
        (1, False, True),
        (2, False, True),
        *((doc_id, False, False) for doc_id in (3, 4, 6)),
    ]


def test_missing_documents_are_identified_from_bitmaps(spark, scratch):
    ids = [None, -65, -64, -1, 0, 5, 5, 63, 64, 900]
    docs = [make_doc(doc_id, source) for doc_id in ids for source in (None, "", "lost")]
    manifest = build_manifest(table(spark, docs), scratch)
    partial_docs = (
        [make_doc(doc_id, None) for doc_id in ids[::2]]
        + [make_doc(doc_id, "") for doc_id in (-1, 63, 7)]
        + [make_doc(0, "new")]
    )
    for audited_docs in (docs, partial_docs, []):
        expected = {
            (row["doc_id"], row["source"]) for row in docs if row not in audited_docs
        }
        actual = collect_sorted_values(
            manifest.missing(table(spark, audited_docs).drop("text")),
            "doc_id",
            "source",
        )
        assert len(actual) == len(expected) and set(actual) == expected


def test_empty_manifest_has_no_root_and_verifies_no_documents(spark, scratch):
    manifest = build_manifest(table(spark, []), scratch)
    assert manifest.root is None and manifest.audit(table(spark, [])).isEmpty()
    assert collect_sorted_values(
        manifest.audit(table(spark, [make_doc(1, "a")])), "verified"
    ) == [False]


def test_ranks_dense_and_sparse_ids_with_auto_broadcast_disabled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(1)
    ids = {
        "dense": list(range(-700, 3000)),
        "scattered": sorted(
            {
                rng.randrange(-(2**bits), 2**bits)
                for bits in range(5, 64)
                for _ in range(40)
            }
        ),
    }
    expected = [
        (group, value, rank, len(values))
        for group, values in ids.items()
        for rank, value in enumerate(values)
    ]
    rows = [(group, value, "") for group, value, _, _ in expected]
    rows = create_small_df(
        session, rng.sample(rows, len(rows)), "group string, id long, tie string"
    )
    index = RankIndex.build(rows, Scratch(session))
    assert (
        collect_sorted_values(index.locate(rows), "group", "id", "rank", "size")
        == expected
    )
    assert index.crowded is None and index.words.where("group = 'dense'").count() == 58
