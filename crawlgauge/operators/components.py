"""Connected components by randomised contraction.

In each iteration, every node merges into its leader: the node with the smallest hash among itself
and its neighbours. The graph shrinks by a constant factor regardless of topology, so even a chain
of millions of nodes needs only a few dozen iterations, each smaller than the last. See Boegeholz,
Brand and Todor, "In-database connected component analysis", ICDE 2020.

To avoid skew, edges are salted into buckets (``stripe``), and leader election collects each node's buckets.
Joining on node and bucket then distributes the edges of a high-degree node across tasks.
"""

from itertools import count

from pyspark.sql import DataFrame

from crawlgauge.operators.frames import aggregate
from crawlgauge.operators.spread import salted_join, salt_bucket_sql
from crawlgauge.sources.scratch import Scratch


def connected_components(edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the ``component`` and component ``size`` for each ``node`` of the undirected edges (``a``, ``b``).

    A component's ID is its smallest node. The returned DataFrame reads from ``scratch``.
    """
    leader_dfs = []
    edges_df = scratch.keep(edges_df, "edges")
    for seed in count():
        salted_df = edges_df.selectExpr(
            "a", "b", f"{salt_bucket_sql(edges_df, 'a, b')} AS stripe"
        )
        leader_dfs.append(scratch.keep(_elect_leaders(salted_df, seed), "leaders"))
        edges_df = scratch.keep(_contract_edges(salted_df, leader_dfs[-1]), "edges")
        if edges_df.isEmpty():
            break

    leader_dfs = [df.drop("stripes") for df in leader_dfs]
    resolved_df = leader_dfs.pop()
    for previous_df in reversed(leader_dfs):
        final_leaders_df = resolved_df.selectExpr(
            "node AS leader", "leader AS final_leader"
        )
        resolved_df = salted_join(
            previous_df, final_leaders_df, ["leader"], "node", "left"
        ).selectExpr("node", "nvl(final_leader, leader) AS leader")
    resolved_df = scratch.keep(resolved_df, "leaders")
    components_df = aggregate(
        resolved_df, ["leader"], component="min(node)", size="count(*)"
    )
    return salted_join(resolved_df, components_df, ["leader"], "node").drop("leader")


def _elect_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    min_endpoint_sql = (
        f"least({_hash_order_key('a', seed)}, {_hash_order_key('b', seed)})"
    )
    candidates_df = edges_df.selectExpr(
        "explode(array(a, b)) AS node", "stripe", f"{min_endpoint_sql} AS offer"
    )
    return aggregate(
        candidates_df, ["node"], leader="min(offer).node", stripes="collect_set(stripe)"
    )


def _hash_order_key(node_column: str, seed: int) -> str:
    return f"struct(xxhash64({seed}, {node_column}) AS hash, {node_column} AS node)"


def _contract_edges(edges_df: DataFrame, leaders_df: DataFrame) -> DataFrame:
    for end in "ab":
        replicated_df = leaders_df.selectExpr(
            f"node AS {end}", f"leader AS leader_{end}", "explode(stripes) AS stripe"
        )
        edges_df = edges_df.join(replicated_df, [end, "stripe"])
    return (
        edges_df.where("leader_a <> leader_b")
        .selectExpr(
            "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
        )
        .distinct()
    )
