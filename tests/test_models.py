"""Tests that evaluate the models on held-out data or against a closed-form fit."""

import math
import random

import numpy as np
import pytest

from crawlgauge.models import largest_paint, weight_profiles
from crawlgauge.models.weight_effects import estimate_weight_effects
from crawlgauge.sources.inputs import read_tables
from crawlgauge.sources.schemas import FIELD_DEVICES, STAGED_PAGES, TECH_CATALOG
from crawlgauge.sources.store import Store
from tests.builders import CATALOG, JUNE, MAY, make_df, page, tech
from tests.comparison import assert_same_rows, collect_rows, collect_sorted_values


def test_predicts_lcp_on_held_out_month(spark, store, sample_data):
    pages_df, visits_df = read_tables(
        spark, str(sample_data / "sf0.01"), STAGED_PAGES, FIELD_DEVICES
    )
    predictions_df = largest_paint.train_and_predict(pages_df, visits_df, store, MAY)
    rows = collect_rows(predictions_df)
    root_pages_df = pages_df.where("is_root_page AND date >= '2025-05-01'").select(
        "date", "client", "page"
    )
    assert len(rows) == root_pages_df.distinct().count()
    assert all(0 <= row["probability"] <= 1 for row in rows)

    pos_scores, neg_scores = (
        np.array([row["probability"] for row in rows if row["good_lcp"] is label])
        for label in (True, False)
    )
    auc = (np.sign(pos_scores[:, None] - neg_scores[None, :]).mean() + 1) / 2
    assert auc >= 0.78
    assert collect_sorted_values(
        store.read(largest_paint.QUALITY), "examples", "area_under_roc"
    ) == [(len(pos_scores) + len(neg_scores), pytest.approx(auc, abs=0.005))]

    columns = ("date", "client", "page", "probability")
    june_examples_df = largest_paint.examples(
        pages_df.where(pages_df.date == JUNE), visits_df
    )
    rescored_df = largest_paint.score(largest_paint.load_model(store), june_examples_df)
    assert collect_sorted_values(rescored_df, *columns) == collect_sorted_values(
        predictions_df.where(predictions_df.date == JUNE), *columns
    )

    unlabeled_predictions_df = largest_paint.train_and_predict(
        pages_df, visits_df.where(visits_df.date < MAY), Store.temporary(spark), MAY
    )
    assert collect_sorted_values(
        unlabeled_predictions_df, *columns
    ) == collect_sorted_values(predictions_df, *columns)


def test_probability_defaults_to_half_without_training_data(spark, store):
    pages_df = make_df(
        spark, STAGED_PAGES, [page("a", summary="{"), page("b", summary={"onLoad": -1})]
    )
    predictions_df = largest_paint.train_and_predict(
        pages_df, make_df(spark, FIELD_DEVICES, []), store, MAY
    )
    assert (
        collect_sorted_values(predictions_df, "good_lcp", "probability")
        == [(None, 0.5)] * 2
    )


def ridge_fit(stacks, sizes, names):
    design_matrix = np.array(
        [[1.0, *(name in stack for name in names)] for stack in stacks]
    )
    penalty = np.diag([0.0, *[10.0] * len(names)])
    return np.linalg.solve(
        design_matrix.T @ design_matrix + penalty, design_matrix.T @ np.log(sizes)
    )


def test_weight_effects_match_closed_form_ridge_fit(spark):
    rng = random.Random(4)
    mixed_stacks = [
        rng.sample(["Loom", "Quill", "Relay", "Unlisted", None], rng.randrange(4))
        for _ in range(200)
    ]
    cases = {
        "mixed": (
            mixed_stacks,
            [
                round(math.exp(12 + 0.7 * ("Loom" in s) + rng.gauss(0, 0.3)))
                for s in mixed_stacks
            ],
        ),
        "inseparable": (
            [["Relay", "Loom", "Quill", "Loom"], ["Relay"], ["Relay"]],
            [9000, 100, 200],
        ),
        "single": ([["Bare"]], [500]),
        "plain": ([[], ["Unlisted"]], [1, 2]),
    }
    pages = [page("unweighed", summary={"bytesTotal": 0}, technologies=[tech("Loom")])]
    expected = []
    for client, (stacks, sizes) in cases.items():
        for stack, size in zip(stacks, sizes):
            pages.append(
                page(
                    "a",
                    client=client,
                    summary={"bytesTotal": size},
                    technologies=[*map(tech, stack)],
                )
            )
        names = sorted(
            {name for stack in stacks for name in stack} - {"Unlisted", None}
        )
        intercept, *effects = ridge_fit(stacks, sizes, names)
        for name, effect in zip(names, effects):
            usage_count = sum(name in stack for stack in stacks)
            expected.append(
                (
                    client,
                    name,
                    usage_count,
                    pytest.approx(effect, abs=1e-5),
                    pytest.approx(intercept, abs=1e-5),
                )
            )

    effects = estimate_weight_effects(
        make_df(spark, STAGED_PAGES, pages), make_df(spark, TECH_CATALOG, CATALOG * 2)
    )
    assert collect_sorted_values(effects, *effects.columns) == sorted(
        expected, key=lambda row: row[:2]
    )


def test_weight_effects_handle_many_clients_and_empty_input(spark):
    stacks = [["Loom"], ["Loom", "Quill"], []]
    catalog_df = make_df(spark, TECH_CATALOG, CATALOG)
    pages, expected = [], []
    for i in range(300):
        client = f"client{i:03d}"
        sizes = [1000 + i, 90_000, 50]
        for stack, size in zip(stacks, sizes):
            pages.append(
                page(
                    "a",
                    client=client,
                    summary={"bytesTotal": size},
                    technologies=[*map(tech, stack)],
                )
            )
        _, loom_effect, quill_effect = ridge_fit(stacks, sizes, ["Loom", "Quill"])
        expected += [
            (client, "Loom", pytest.approx(loom_effect)),
            (client, "Quill", pytest.approx(quill_effect)),
        ]

    effects_df = estimate_weight_effects(
        make_df(spark, STAGED_PAGES, pages), catalog_df
    )
    assert (
        collect_sorted_values(effects_df, "client", "technology", "effect") == expected
    )
    assert estimate_weight_effects(
        make_df(spark, STAGED_PAGES, []), catalog_df
    ).isEmpty()


def test_profiles_explain_most_variance_regardless_of_partitioning(
    spark, store, sample_data
):
    (pages_df,) = read_tables(spark, str(sample_data / "sf0.01"), STAGED_PAGES)
    rows = collect_rows(weight_profiles.publish_profiles(pages_df, store))
    shares, profiles = (
        np.array([row[column] for row in rows]) for column in ("shares", "profile")
    )
    assert set(profiles) == set(range(5))
    assert shares.sum(axis=1) == pytest.approx(1)

    saved_profiles = collect_sorted_values(
        store.read(weight_profiles.PROFILES), "profile", "page_rows", "mean_shares"
    )
    centroids = np.array(
        [shares[profiles == profile].mean(axis=0) for profile in range(5)]
    )
    assert saved_profiles == [
        (n, (profiles == n).sum(), pytest.approx(list(centroids[n]))) for n in range(5)
    ]
    assert ((shares - centroids[profiles]) ** 2).sum() <= 0.3 * (
        (shares - shares.mean(axis=0)) ** 2
    ).sum()

    assert_same_rows(
        collect_rows(weight_profiles.publish_profiles(pages_df.repartition(7), store)),
        rows,
    )


def test_profiles_handle_fewer_pages_than_clusters(spark, store):
    script_only_page = page(
        "a", summary={"bytesJS": 5, "bytesImg": -1, "bytesCss": "9"}
    )
    pages_without_bytes = [
        page("b", summary={"bytesJS": 0}),
        page("c", summary='{"bytesJS": 5'),
    ]
    assignments_df = weight_profiles.publish_profiles(
        make_df(spark, STAGED_PAGES, [script_only_page] * 2 + pages_without_bytes),
        store,
    )
    assert (
        collect_sorted_values(assignments_df, "shares", "profile")
        == [([0, 1, 0, 0, 0, 0, 0], 0)] * 2
    )
    assert weight_profiles.publish_profiles(
        make_df(spark, STAGED_PAGES, pages_without_bytes), store
    ).isEmpty()
