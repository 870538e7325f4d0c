"""Tests that compare the generic operators with brute-force reference implementations."""

import json
import random
import re
from collections import Counter, defaultdict
from itertools import product, starmap
from statistics import median_low

import pytest

from crawlgauge.concurrency import run_concurrently
from crawlgauge.insights import duckdb_sql
from crawlgauge.insights.linkage import site_links
from crawlgauge.insights.queries import host_dependency_rank
from crawlgauge.operators.components import connected_components
from crawlgauge.operators.distributions import with_pdf_and_cdf
from crawlgauge.operators.frames import create_small_df
from crawlgauge.operators.history import join_previous_month
from crawlgauge.operators.pagerank import page_rank
from crawlgauge.operators.quantiles import Summariser
from crawlgauge.operators.samples import count_and_sample
from crawlgauge.operators.spread import with_row_index, with_running_totals, salted_join
from crawlgauge.sources.scratch import Scratch
from tests.builders import APRIL, JUNE, MAY
from tests.comparison import query_duckdb, collect_sorted_values


def test_cdf_starts_with_null_bin_and_ends_at_exactly_one(spark):
    bins = [("a", None, 0.1), *(("a", float(n), 0.1) for n in range(9))]
    distribution_df = with_pdf_and_cdf(
        create_small_df(spark, bins, "chart string, bin double, volume double"),
        ["chart"],
    )
    cdf = collect_sorted_values(distribution_df, "bin", "cdf")
    assert cdf[0] == (None, pytest.approx(0.1))
    assert cdf[-1] == (8.0, 1.0)


def test_count_and_sample_limits_sample_size_and_groups_null_keys(spark):
    df = create_small_df(
        spark,
        [(None, n) for n in range(500, 0, -1)] + [("few", 7)],
        "key string, n int",
    )
    sampled_df = count_and_sample(df, ["key"], "n", 3)
    assert collect_sorted_values(sampled_df, "key", "members", "sample") == [
        (None, 500, [1, 2, 3]),
        ("few", 1, [7]),
    ]


def test_join_previous_month_matches_only_consecutive_months(spark):
    df = create_small_df(
        spark,
        [(APRIL, "a", 1), (MAY, "a", 2), (APRIL, "b", 3)],
        "date date, key string, n int",
    )
    assert collect_sorted_values(
        join_previous_month(df, ["key"]), "key", "date", "before.n AS b", "now.n"
    ) == [
        ("a", APRIL, None, 1),
        ("a", MAY, 1, 2),
        ("a", JUNE, 2, None),
        ("b", APRIL, None, 3),
        ("b", MAY, 3, None),
    ]


def collect_medians(summariser, states_df):
    return collect_sorted_values(
        states_df,
        "key",
        *(f"{summariser.quantile(name)} AS {name}" for name in summariser.values),
    )


def test_weighted_medians_match_medians_of_repeated_rows(spark):
    rng = random.Random(1)
    rows = [
        ("nulls", None, None, 1),
        ("lone", 4.0, None, 1),
        ("even", 1.0, 0.0, 2),
        ("even", 2.0, -0.0, 2),
    ]
    rows += [("unweighted", float(n), None if n else 5.0, 1) for n in range(4)]
    for _ in range(900):
        key = rng.choice(["hot", f"group{rng.randrange(40)}"])
        x_value = rng.choice([None, rng.uniform(-1e6, 1e6), 1 + rng.random() / 1e6])
        rows.append((key, x_value, float(rng.randrange(4)), rng.choice([1, 1, 2, 300])))
    df = create_small_df(spark, rows, "key string, x double, y double, w bigint")

    def reference_median(key, column_index):
        repeated_values = [
            row[column_index]
            for row in rows
            if row[0] == key and row[column_index] is not None
            for _ in range(row[3])
        ]
        return median_low(repeated_values) if repeated_values else None

    summariser = Summariser(["x", "y"])
    for max_rows in (len(rows), 10**7):
        assert collect_medians(
            summariser, summariser.summarise(df, ["key"], "w", "x, y", max_rows)
        ) == [
            (key, reference_median(key, 1), reference_median(key, 2))
            for key in sorted({row[0] for row in rows})
        ]


@pytest.mark.parametrize(
    ("rank_error", "stripe_rows", "count"),
    [(0.0009, 20_000, 150_000), (0.05, 200, 40_000)],
)
def test_large_group_quantiles_have_bounded_rank_error_and_state_size(
    spark, rank_error, stripe_rows, count
):
    df = spark.range(count).selectExpr(
        "id",
        "'hot' AS key",
        "least(id % 10, 2) AS band",
        "exp(pmod(xxhash64(id), 1000003) / 5e4) AS skewed",
        "if(id % 97 = 0, double(id), NULL) AS rare",
        "double(pmod(hash(id), 5)) AS tied",
        "if(id % 5000 = 7, 9000, 1 + id % 3) AS w",
    )
    summariser = Summariser(["skewed", "rare", "tied"], ["w"], rank_error, stripe_rows)
    state_df = summariser.merge(
        summariser.summarise(df, ["key", "band"], "w", "id", count), ["key"]
    )
    quantile_specs = list(product(summariser.values, (0.1, 0.5, 0.99)))
    state_size, total_weight, *quantiles = state_df.selectExpr(
        "size(points)", "w", *starmap(summariser.quantile, quantile_specs)
    ).first()

    pandas_df = df.toPandas()
    assert (
        state_size < 3 * stripe_rows
        and state_size < count / 10
        and total_weight == pandas_df.w.sum()
    )
    for (column, probability), value in zip(quantile_specs, quantiles):
        values = pandas_df[column]
        non_null_weight = pandas_df.w[pandas_df[column].notna()].sum()
        assert (values == value).any()
        assert (
            pandas_df.w[values < value].sum() / non_null_weight
            < probability + rank_error
        )
        assert (
            pandas_df.w[values <= value].sum() / non_null_weight
            >= probability - rank_error
        )


@pytest.mark.parametrize("stripe_rows", [200, 10_000])
def test_approximate_quantiles_are_independent_of_partitioning(spark, stripe_rows):
    df = spark.range(6000).selectExpr(
        "id",
        "nullif(id % 2, 0) AS key",
        "nullif(id % 3, 0) AS copy",
        "double(nullif(hash(id) % 500, 0)) AS x",
    )
    summariser = Summariser(["x"], rank_error=0.05, stripe_rows=stripe_rows)

    def compute_medians(*partition_cols):
        states_df = summariser.summarise(
            df, ["key", "copy"], "1 + id % 5", "id", 1000, deal_by=partition_cols
        )
        return sorted(
            states_df.selectExpr(
                "nvl(key, 0)", "nvl(copy, 0)", summariser.quantile("x")
            ).collect()
        )

    assert compute_medians("key") == compute_medians()


@pytest.fixture
def hot_rows(spark):
    """Return a DataFrame with a skewed key, in a session with auto-broadcast joins and AQE disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    return session.range(3000).selectExpr("id", "if(id < 2700, 0, id % 3 + 1) AS key")


def test_salted_join_distributes_skewed_key_and_matches_regular_join(hot_rows):
    lookup_df = create_small_df(
        hot_rows.sparkSession,
        [(0, "hot"), (1, "a"), (1, "b"), (9, "unused")],
        "key long, name string",
    )
    joined_df = salted_join(hot_rows, lookup_df, ["key"], "id", "left")
    assert collect_sorted_values(joined_df, "id", "name") == collect_sorted_values(
        hot_rows.join(lookup_df, "key", "left"), "id", "name"
    )
    assert (
        max(Counter(collect_sorted_values(joined_df, "spark_partition_id()")).values())
        < 1000
    )


def test_row_index_is_contiguous_and_distributed_across_partitions(hot_rows):
    indexed_df = with_row_index(hot_rows, ["key"], "id", "n")
    window_expr = "row_number() OVER (PARTITION BY key ORDER BY xxhash64(id)) - 1"
    assert collect_sorted_values(indexed_df, "id", "n") == collect_sorted_values(
        hot_rows, "id", window_expr
    )
    assert (
        max(
            Counter(
                partition_id
                for partition_id, _ in collect_sorted_values(
                    indexed_df, "spark_partition_id()", "n"
                )
            ).values()
        )
        < 1000
    )


def test_running_totals_for_skewed_key_match_window_function(hot_rows):
    df = hot_rows.selectExpr("*", "id % 7 AS n")
    totals_df = with_running_totals(
        df, ["key"], ["id"], ["n"], Scratch(df.sparkSession)
    )
    window_exprs = (
        "sum(n) OVER (PARTITION BY key ORDER BY id) - n",
        "sum(n) OVER (PARTITION BY key)",
    )
    assert collect_sorted_values(
        totals_df, "id", "n_before", "n_total"
    ) == collect_sorted_values(df, "id", *window_exprs)
    assert (
        max(
            Counter(
                partition_id
                for partition_id, _ in collect_sorted_values(
                    totals_df, "spark_partition_id()", "n_before"
                )
            ).values()
        )
        < 1000
    )


def test_connected_components_of_chain_star_and_random_edges(spark):
    rng = random.Random(2)
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1100)]
        + [(5000, 5000)]
    )
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)
    ] + edges[:5]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))

    components_df = connected_components(
        create_small_df(spark, edges, "a int, b int"), Scratch(spark)
    )
    assert collect_sorted_values(components_df, "node", "component", "size") == sorted(
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    )


class SpyScratchDir(Scratch):
    """Records the join keys in the physical plan of each DataFrame it materialises."""

    def __init__(self, spark, capsys):
        super().__init__(spark)
        self.capsys, self.join_keys = capsys, set()

    def keep(self, df, purpose):
        df.explain()
        for keys in re.findall(r"Join \[([^\]]*)\]", self.capsys.readouterr().out):
            self.join_keys.add(tuple(re.findall(r"(\w+)#", keys)))
        return super().keep(df, purpose)


def test_graph_operators_use_salted_joins_for_hub_edges(spark, capsys):
    edges = [(0, n) for n in range(1, 400)] + [(n, 0) for n in range(200, 600)]
    scratch = SpyScratchDir(spark, capsys)
    components_df = connected_components(
        create_small_df(spark, edges, "a int, b int"), scratch
    )
    assert collect_sorted_values(components_df, "node", "component", "size") == [
        (node, 0, 600) for node in range(600)
    ]
    ranks_df = page_rank(
        create_small_df(spark, edges, "source int, target int"), scratch, iterations=3
    )
    assert dict(collect_sorted_values(ranks_df, "node", "score")) == pytest.approx(
        reference_page_rank(edges, 3)
    )
    endpoint_join_keys = {
        keys for keys in scratch.join_keys if keys[0] in ("a", "b", "source", "target")
    }
    assert endpoint_join_keys == {
        (endpoint, "stripe") for endpoint in ("a", "b", "source", "target")
    }


def test_site_links_require_two_to_ten_sites_per_body_and_use_partial_group_limit(
    spark, capsys
):
    site_counts = (1, 2, 10, 11, 3000)
    request_rows = [
        (f"{site_count}-{n:04}/", json.dumps({"_body_hash": str(site_count)}))
        for site_count in site_counts
        for n in range(site_count)
    ]
    requests_df = create_small_df(
        spark, request_rows * 2, "root_page string, payload string"
    )
    links_df = site_links(
        requests_df.selectExpr("*", "'css' AS type", "root_page AS url")
    )
    assert collect_sorted_values(links_df, "a", "b") == [
        *(("10-0000/", f"10-{n:04}/") for n in range(1, 10)),
        ("2-0000/", "2-0001/"),
    ]
    links_df.explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and re.search("WindowGroupLimit.*Partial", plan)


def reference_page_rank(edges, iterations=20):
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(source for source, _ in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = defaultdict(float)
        for source, target in edges:
            contributions[target] += scores[source] / out_degree[source]
        dangling_mass = sum(scores[node] for node in nodes if node not in out_degree)
        scores = {
            node: (0.15 + 0.85 * dangling_mass) / len(nodes)
            + 0.85 * contributions[node]
            for node in nodes
        }
    return scores


@pytest.mark.parametrize("iterations", [1, 2, 20])
def test_page_rank_with_cycles_and_dangling_nodes(spark, iterations):
    edges = [(0, 1), (1, 0), (1, 2), (2, 3), (3, 4), (4, 2), (5, 2), (5, 6), (7, 6)]
    ranks_df = page_rank(
        create_small_df(spark, edges, "source int, target int"),
        Scratch(spark),
        iterations,
    )
    assert dict(collect_sorted_values(ranks_df, "node", "score")) == pytest.approx(
        reference_page_rank(edges, iterations), rel=1e-10
    )


def test_host_ranks_match_reference_on_sample_crawl(spark, sample_data):
    folder = str(sample_data / "sf0.01")
    edges = [
        tuple(row.values())
        for row in query_duckdb(duckdb_sql.HOST_DEPENDENCIES, folder)
    ]
    ranks = collect_sorted_values(
        host_dependency_rank(spark, folder), "host", "score", "dependents"
    )
    assert {host: score for host, score, _ in ranks} == pytest.approx(
        reference_page_rank(edges), rel=1e-10
    )
    assert {host: count for host, _, count in ranks if count} == Counter(
        target for _, target in edges
    )


def test_graph_operators_handle_empty_input(spark):
    assert connected_components(
        create_small_df(spark, [], "a int, b int"), Scratch(spark)
    ).isEmpty()
    assert page_rank(
        create_small_df(spark, [], "source int, target int"), Scratch(spark)
    ).isEmpty()


def test_run_concurrently_completes_other_actions_when_one_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
