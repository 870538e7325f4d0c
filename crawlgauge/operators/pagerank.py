"""Fixed-iteration PageRank that avoids iterating over the whole graph.

In each iteration, every node receives the same *base score* from teleportation and dangling nodes,
plus contributions from its incoming edges. Unrolled, a score is the sum over k of the base score
from k iterations earlier times the weight of all walks of length k that end at the node.

Walk weights are independent of the base scores, and a walk can only continue through a non-dangling
node (one with outgoing edges). The loop therefore uses only edges into those nodes, and stops early
when no walk can be extended. The result matches standard power iteration.

To handle skew, edges are assigned to salt buckets (the ``stripe`` column), and each node lists the
buckets of its edges. Joins use both node and bucket, so even a node incident to a third of all
edges is spread across all tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from crawlgauge.functions.literals import array_of, literal
from crawlgauge.operators.frames import aggregate, union_all
from crawlgauge.operators.spread import salt_bucket_sql
from crawlgauge.sources.scratch import Scratch


def page_rank(
    edges: DataFrame, scratch: Scratch, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the in-degree (``in_edges``) and PageRank ``score`` of each ``node``.

    ``edges`` must contain distinct (``source``, ``target``) pairs. Scores are initialised uniformly
    and always sum to 1. The returned DataFrame reads from ``scratch``.
    """
    if iterations < 1:
        raise ValueError("PageRank needs at least one iteration")
    edges = scratch.keep(edges, "edges")
    edges = edges.selectExpr(
        "source", "target", f"{salt_bucket_sql(edges, 'source, target')} AS stripe"
    )
    nodes = aggregate(
        edges.selectExpr("posexplode(array(source, target)) AS (end, node)", "stripe"),
        ["node"],
        out_edges="count_if(end = 0)",
        in_edges="count_if(end = 1)",
        out_stripes="collect_set(stripe) FILTER (WHERE end = 0)",
        in_stripes="collect_set(stripe) FILTER (WHERE end = 1)",
    )
    nodes = scratch.keep(nodes, "nodes")
    source_nodes = nodes.where("out_edges > 0").selectExpr(
        "*", f"{literal(damping)} / out_edges AS share"
    )

    walks = _compute_walk_weights(edges, source_nodes, iterations - 1, scratch)
    weights = dict(aggregate(walks, ["length"], weight="sum(weight)").collect())
    base_scores = _compute_base_scores(
        [weights.get(k, 0.0) for k in range(iterations)], nodes.count(), damping
    )

    penultimate_scores = aggregate(
        walks, ["node"], weight=f"sum(weight * {array_of(base_scores[-2::-1])}[length])"
    )
    return nodes.join(
        _propagate_weights(penultimate_scores, source_nodes, edges), "node", "left"
    ).selectExpr(
        "node", "in_edges", f"{literal(base_scores[-1])} + nvl(weight, 0) AS score"
    )


def _propagate_weights(
    weights: DataFrame, source_nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    """Propagate each node's ``weight`` one hop along its outgoing edges."""
    outgoing_weights = weights.join(source_nodes, "node").selectExpr(
        "node AS source", "explode(out_stripes) AS stripe", "weight * share AS weight"
    )
    contributions = edges.join(outgoing_weights, ["source", "stripe"])
    return aggregate(
        contributions.withColumnRenamed("target", "node"),
        ["node"],
        weight="sum(weight)",
    )


def _compute_walk_weights(
    edges: DataFrame, source_nodes: DataFrame, max_length: int, scratch: Scratch
) -> DataFrame:
    """Compute the total ``weight`` of walks ending at each non-dangling node, by walk ``length``."""
    salted_targets = source_nodes.selectExpr(
        "node AS target", "explode(in_stripes) AS stripe"
    )
    non_dangling_edges = scratch.keep(
        edges.join(salted_targets, ["target", "stripe"]), "relays"
    )
    walks = [source_nodes.selectExpr("node", "1D AS weight")]
    while len(walks) <= max_length:
        extended_walks = scratch.keep(
            _propagate_weights(walks[-1], source_nodes, non_dangling_edges), "walks"
        )
        if extended_walks.isEmpty():
            break
        walks.append(extended_walks)
    return union_all(
        walk.selectExpr("*", f"{length} AS length") for length, walk in enumerate(walks)
    )


def _compute_base_scores(
    walk_weights: Sequence[float], node_count: int, damping: float
) -> list[float]:
    """Compute the initial base score and the base score after each iteration.

    Rank mass not propagated along edges is redistributed uniformly. The propagated mass is the
    damped score of the non-dangling nodes, derived from earlier base scores and total walk weights.
    """
    uniform_score = 1 / max(node_count, 1)
    base_scores = [uniform_score]
    for _ in walk_weights:
        non_dangling_mass = sum(
            base * weight for base, weight in zip(reversed(base_scores), walk_weights)
        )
        base_scores.append((1 - damping * non_dangling_mass) * uniform_score)
    return base_scores
