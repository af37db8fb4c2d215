"""Predict ln(1 + in-links) from a page's title, site and age."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    lit,
    log1p,
    signum,
    size,
    sqrt,
    stddev_pop,
    unix_seconds,
    var_pop,
    when,
)

from pageweave.functions.dates import SECONDS_PER_DAY
from pageweave.functions.tokens import tokenize_lowercase
from pageweave.learning.holdout import is_held_out
from pageweave.operators.joins import side_join
from pageweave.sources.scratch import materialize

# A term's effect (its mean label minus the global mean) is shrunk by this many standard errors.
NOISE_STANDARD_ERRORS = 3.0
# Keeps the regression solvable when features are constant or collinear.
_RIDGE_PENALTY = 1e-6
_FEATURE_COLUMNS = [
    "log_tokens",
    "no_tokens",
    "extra_age",
    "undated",
    "word_effect",
    "site_effect",
]
# A colon is a token delimiter, so this prefix cannot collide with a word.
_SITE_TERM_PREFIX = "site:"


@dataclass(frozen=True)
class PopularityModel:
    """A target-encoded `effect` per `term` (word or site), and a regression on the summed effects.

    The effects table has one row per term, so the model size grows with the vocabulary.
    """

    effects: DataFrame
    regression: PipelineModel

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PopularityModel:
        """Load a model written by `save`."""
        effects = spark.read.parquet(f"{path}/effects")
        return cls(effects, PipelineModel.load(f"{path}/regression"))

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.effects.write.parquet(f"{path}/effects")
        self.regression.save(f"{path}/regression")


class HoldoutMetrics(NamedTuple):
    """Holdout mean squared error of the model and of a baseline predicting the training mean."""

    n_held_out: int
    error: float | None
    baseline: float | None


def _explode_terms(pages: DataFrame) -> DataFrame:
    words = array_distinct(tokenize_lowercase(coalesce("line", lit(""))))
    site = concat_ws(":", lit(_SITE_TERM_PREFIX), "site")
    return pages.withColumn("term", explode(array_append(words, site)))


def _with_features(pages: DataFrame, effects: DataFrame) -> DataFrame:
    is_site = col("term").startswith(_SITE_TERM_PREFIX)
    effect_sums = (
        side_join(_explode_terms(pages).select("page_id", "term"), effects, ["term"])
        .groupBy("page_id")
        .agg(
            F.sum(when(~is_site, col("effect"))).alias("word_effect"),
            F.sum(when(is_site, col("effect"))).alias("site_effect"),
        )
    )
    n_tokens = size(tokenize_lowercase(coalesce("line", lit(""))))
    enriched = pages.join(effect_sums, "page_id", "left").fillna(
        0.0, ["word_effect", "site_effect"]
    )
    return enriched.withColumns(
        {
            "log_tokens": log1p(n_tokens),
            "no_tokens": n_tokens == 0,
            "created_day": unix_seconds("created_at") / SECONDS_PER_DAY,
            "undated": col("created_at").isNull(),
        }
    )


def fit_popularity(pages: DataFrame) -> PopularityModel:
    """Fit the model on the training split of a materialized table with in-link counts in `cnt`."""
    training = pages.filter(~is_held_out("page_id")).withColumn("label", log1p("cnt"))
    created_day = unix_seconds("created_at") / SECONDS_PER_DAY
    summary = training.agg(avg("label"), stddev_pop("label"), avg(created_day))
    mean, stddev, mean_day = summary.first()
    mean_diff = avg("label") - (mean or 0.0)
    excess = F.abs(mean_diff) - NOISE_STANDARD_ERRORS * (stddev or 0.0) / sqrt(
        count("*")
    )
    effect = (signum(mean_diff) * greatest(excess, lit(0.0))).alias("effect")
    effects = materialize(
        _explode_terms(training).groupBy("term").agg(effect).filter("effect <> 0")
    )
    if not stddev:
        constant_sql = f"SELECT *, {mean or 0}D AS prediction FROM __THIS__"
        return PopularityModel(
            effects, PipelineModel([SQLTransformer(statement=constant_sql)])
        )
    age_sql = f"SELECT *, coalesce({mean_day or 0}D - created_day, 0D) AS extra_age FROM __THIS__"
    stages = [
        SQLTransformer(statement=age_sql),
        VectorAssembler(inputCols=_FEATURE_COLUMNS, outputCol="features"),
        LinearRegression(regParam=_RIDGE_PENALTY, solver="normal"),
    ]
    examples = materialize(_with_features(training, effects).drop("line", "site"))
    return PopularityModel(effects, Pipeline(stages=stages).fit(examples))


def predict_popularity(model: PopularityModel, pages: DataFrame) -> DataFrame:
    """Add `predicted_log_cnt` to pages with nullable `line`, `site` and `created_at` columns."""
    clipped_prediction = greatest("prediction", lit(0.0)).alias("predicted_log_cnt")
    predictions = model.regression.transform(_with_features(pages, model.effects))
    return predictions.select(*pages.columns, clipped_prediction)


def evaluate_popularity(predictions: DataFrame) -> HoldoutMetrics:
    """Compute holdout metrics from a table of `cnt`, `held_out` and `predicted_log_cnt`."""
    label = log1p("cnt")
    held_out = col("held_out")
    holdout_label = when(held_out, label)
    bias = avg(holdout_label) - avg(when(~held_out, label))
    mse = avg(F.pow(holdout_label - col("predicted_log_cnt"), 2))
    return HoldoutMetrics(
        *predictions.agg(
            count(holdout_label), mse, var_pop(holdout_label) + bias * bias
        ).first()
    )
