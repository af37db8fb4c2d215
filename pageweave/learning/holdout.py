"""Editor-assigned topic labels and the train/holdout split used for model evaluation."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lit

from pageweave.operators.statistics import count_by_key
from pageweave.sources.scratch import materialize

HOLDOUT_MODULUS = 5


def is_held_out(page_id_col: str) -> Column:
    """Flag pages whose label or count is reserved for evaluation. They still get predictions."""
    return col(page_id_col) % HOLDOUT_MODULUS == 0


class AccuracyMetrics(NamedTuple):
    """Holdout accuracy of the model and of the majority-class baseline."""

    n_held_out: int
    accuracy: float | None
    baseline: float | None


class TopicLabels:
    """Pages with exactly one editor-assigned topic, split into training and holdout sets.

    `commonest` is the most frequent topic in the training set, or None if that set is empty.
    """

    def __init__(self, page_topics: DataFrame) -> None:
        self._labels = materialize(
            page_topics.groupBy("page_id")
            .agg(F.min("topic").alias("topic"), F.max("topic").alias("other"))
            .filter(col("topic") == col("other"))
            .drop("other")
        )
        self.training = self._labels.filter(~is_held_out("page_id"))
        topic_counts = count_by_key(self.training, "topic").orderBy(
            desc("cnt"), "topic"
        )
        self.commonest = next((row.topic for row in topic_counts.take(1)), None)

    def evaluate(self, predictions: DataFrame) -> AccuracyMetrics:
        """Evaluate a table of `page_id` and `predicted_topic` against the held-out labels."""
        topic = col("topic")
        majority = lit(self.commonest)
        holdout = self._labels.filter(is_held_out("page_id")).join(
            predictions, "page_id"
        )
        is_correct = [
            (topic == pred).cast("int") for pred in (col("predicted_topic"), majority)
        ]
        return AccuracyMetrics(*holdout.agg(count("*"), *map(avg, is_correct)).first())
