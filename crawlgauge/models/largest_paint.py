"""Predict from lab data whether a home page has a good real-user Largest Contentful Paint (LCP).

Field data arrives a month late and is unavailable for low-traffic sites. A logistic regression on
the lab measurements covers both cases.
"""

from datetime import date
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from crawlgauge.concurrency import run_concurrently
from crawlgauge.functions import vitals
from crawlgauge.functions.audits import audit, category_score
from crawlgauge.functions.jsonvalues import document
from crawlgauge.functions.literals import aliased, literal
from crawlgauge.functions.urls import home_page
from crawlgauge.operators.frames import (
    aggregate,
    create_small_df,
    union_all,
    with_parsed_json,
)
from crawlgauge.sources.scratch import Scratch
from crawlgauge.sources.store import Store, Table

MODEL_FOLDER = "models/good_lcp"

PREDICTIONS = Table(
    "good_lcp_predictions",
    """date date, client string, page string,
    good_lcp boolean COMMENT 'What the field data says, once there is any',
    probability double COMMENT 'The predicted chance that good_lcp is true'""",
    partition_by=("date",),
)

QUALITY = Table(
    "good_lcp_quality",
    """held_out_from date COMMENT 'Only earlier months were trained on',
    examples bigint COMMENT 'Labelled pages from that date on',
    area_under_roc double COMMENT 'Null unless both outcomes occur among them'""",
)

_EXAMPLE_KEYS = ["date", "client", "page"]
_SUMMARY = document("summary")
_PAYLOAD = document("payload")

# Log-transform times and sizes because their effects are multiplicative; -1 and 0 become null.
_PREDICTORS = {
    "first_content": f"ln({_PAYLOAD['_chromeUserTiming.firstContentfulPaint'].lax_number()})",
    "speed_index": f"ln({_PAYLOAD['_SpeedIndex'].lax_number()})",
    "content_loaded": f"ln({_SUMMARY['onContentLoaded'].lax_number()})",
    "loaded": f"ln({_SUMMARY['onLoad'].lax_number()})",
    "total_bytes": f"ln({_SUMMARY['bytesTotal'].lax_number()})",
    "script_bytes": f"ln({_SUMMARY['bytesJS'].lax_number()})",
    "interactive": f"ln(nvl({audit('interactive')['numericValue'].lax_number()}, "
    f"{audit('interactive')['rawValue'].lax_number()}))",
    "performance_score": category_score("performance").lax_number(),
}

REGULARISATION = 0.01

# Floating-point sums depend on task completion order. Rounding keeps that noise out of the output.
PROBABILITY_DECIMALS = 6


def examples(pages_df: DataFrame, visits_df: DataFrame) -> DataFrame:
    """Return one row per date, client and home page, with its predictors and ``good_lcp`` label if known."""
    home_pages_df = with_parsed_json(
        pages_df.where("is_root_page"), "summary", "payload", "lighthouse"
    )
    predictors_df = aggregate(
        home_pages_df.selectExpr(*_EXAMPLE_KEYS, *aliased(_PREDICTORS)),
        _EXAMPLE_KEYS,
        **{name: f"avg({name})" for name in _PREDICTORS},
    )
    lcp_df = visits_df.where(
        f"{vitals.IS_CRAWLED_DEVICE} AND {vitals.is_measured('lcp')}"
    ).selectExpr(
        "*",
        f"{vitals.client_for_device('device')} AS client",
        f"{home_page('origin')} AS page",
    )
    labels_df = aggregate(
        lcp_df, _EXAMPLE_KEYS, good_lcp=f"bool_or({vitals.is_good('lcp')})"
    )
    return predictors_df.join(labels_df, _EXAMPLE_KEYS, "left")


def train(examples_df: DataFrame) -> PipelineModel:
    """Fit a model to the labelled rows from ``examples``, imputing missing predictors with the mean."""
    labelled_df = examples_df.where("good_lcp IS NOT NULL")
    means = labelled_df.selectExpr(
        *(f"nvl(avg({name}), 0D)" for name in _PREDICTORS)
    ).first()
    features = {
        f"{name}_centred": f"nvl({name} - {literal(mean)}, 0D)"
        for name, mean in zip(_PREDICTORS, means)
    }
    features["is_mobile"] = "double(client <=> 'mobile')"
    # Add one mean-valued row per class as a prior, so that even empty or single-class data can be fit.
    prior_df = create_small_df(
        examples_df.sparkSession, [(True,), (False,)], "good_lcp boolean"
    )
    stages = [
        SQLTransformer(
            statement=f"SELECT *, {', '.join(aliased(features))} FROM __THIS__"
        ),
        VectorAssembler(inputCols=list(features), outputCol="features"),
        LogisticRegression(
            regParam=REGULARISATION, family="binomial", probabilityCol="chances"
        ),
    ]
    training_df = union_all([labelled_df, prior_df]).selectExpr(
        "*", "double(good_lcp) AS label"
    )
    return Pipeline(stages=stages).fit(training_df)


def score(model: PipelineModel, examples_df: DataFrame) -> DataFrame:
    """Return the keys, label and predicted ``probability`` for each row from ``examples``."""
    predictions_df = model.transform(examples_df).withColumn(
        "chances", vector_to_array("chances")
    )
    return predictions_df.selectExpr(
        *_EXAMPLE_KEYS,
        "good_lcp",
        f"round(chances[1], {PROBABILITY_DECIMALS}) AS probability",
    )


def load_model(store: Store) -> PipelineModel:
    """Load the saved model to score later crawls without retraining."""
    return PipelineModel.load(f"{store.root}/{MODEL_FOLDER}")


def train_and_predict(
    pages_df: DataFrame, visits_df: DataFrame, store: Store, cutoff: date
) -> DataFrame:
    """Train on the months before ``cutoff`` and score the remaining months.

    Saves the model, the predictions and the evaluation metrics for the holdout months.
    """
    with Scratch(store.spark) as scratch:
        examples_df = scratch.keep(examples(pages_df, visits_df), "examples")
        model = train(examples_df.where(f"date < {literal(cutoff)}"))
        scored = score(model, examples_df.where(f"date >= {literal(cutoff)}"))
        save_model = partial(
            model.write().overwrite().save, f"{store.root}/{MODEL_FOLDER}"
        )
        run_concurrently(
            store.spark,
            [save_model, partial(_publish_with_quality, scored, store, cutoff)],
        )
    return store.read(PREDICTIONS)


def _publish_with_quality(scored: DataFrame, store: Store, cutoff: date) -> None:
    labelled_df = store.publish(PREDICTIONS, scored).where("good_lcp IS NOT NULL")
    total_count, positive_count = labelled_df.selectExpr(
        "count(*)", "count_if(good_lcp)"
    ).first()
    auc = None
    if 0 < positive_count < total_count:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
        auc = evaluator.evaluate(
            labelled_df.selectExpr("probability", "double(good_lcp) AS label")
        )
    store.replace(
        QUALITY,
        create_small_df(store.spark, [(cutoff, total_count, auc)], QUALITY.schema),
    )
