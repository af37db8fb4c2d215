"""A naive Bayes model of title words, stored as a table so words and topics need no size limit."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_list,
    count,
    count_if,
    expr,
    get,
    lit,
    log,
    log1p,
    posexplode,
    rint,
    size,
    sort_array,
    struct,
    when,
)

from pageweave.operators.joins import side_join, total_bytes
from pageweave.operators.ordering import number_rows
from pageweave.operators.statistics import count_by_key
from pageweave.sources.files import HadoopPath
from pageweave.sources.scratch import ScratchTable, materialize, write_scratch

SMOOTHING = 0.5
# Multiples of this step sum exactly as doubles, so scores do not depend on row order.
_QUANTIZATION_STEP = 2.0**-20
# Number of topics scored together, pivoted into the columns of one row.
TOPICS_PER_BLOCK = 16


def _topic_score(topic: Column, weight: Column, vocab_size: int) -> Column:
    """Build a (`score`, `topic`) struct from a title's summed word `weight`; null if it is null."""
    log_denominator = log(topic["total"] + SMOOTHING * vocab_size)
    score = weight + log(topic["total"]) - col("n_known") * log_denominator
    return when(
        weight.isNotNull(), struct(score.alias("score"), topic["topic"].alias("topic"))
    )


@dataclass(frozen=True)
class WordModel:
    """Occurrence counts (`cnt`) for each `word` and `topic`.

    `fallback` is the topic predicted for a title with no known words.
    """

    counts: DataFrame
    fallback: str | None

    @classmethod
    def fit(cls, occurrences: DataFrame, fallback: str | None) -> WordModel:
        """Fit the model from one (`word`, `topic`) row per word occurrence in a labeled title."""
        return cls(materialize(count_by_key(occurrences, "word", "topic")), fallback)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WordModel:
        """Load a model written by `save`."""
        summary = json.loads(HadoopPath(spark, f"{path}/summary.json").read_text())
        schema = "word string, topic string, cnt bigint"
        return cls(
            spark.read.schema(schema).parquet(f"{path}/words"), summary["fallback"]
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.counts.write.parquet(f"{path}/words")
        summary = {"fallback": self.fallback}
        HadoopPath(self.counts.sparkSession, f"{path}/summary.json").write_text(
            json.dumps(summary)
        )

    def best_topics(self, words: DataFrame) -> DataFrame:
        """Return the most likely `topic` per `page_id`, among topics containing any of its words.

        A word joins to one row per topic block, however many of the block's topics contain it, and
        adds nothing to the sum of a topic that lacks it. Ties go to the topic that sorts last.
        """
        blocks = self._topic_blocks()
        weight_cols = [f"weight_{i}" for i in range(blocks.metrics["width"] or 1)]
        weights = self._weights(blocks, weight_cols)
        weight_sums = (
            side_join(words, weights.rows, ["word"], size=weights.metrics["size"])
            .groupBy("page_id", "block")
            .agg(
                count("*").alias("n_words"),
                *[F.sum(name).alias(name) for name in weight_cols],
            )
            .withColumn("n_known", F.max("n_words").over(Window.partitionBy("page_id")))
        )
        with_topics = side_join(
            weight_sums, blocks.rows, ["block"], size=blocks.metrics["size"]
        )
        scores = [
            _topic_score(get("topics", i), col(name), weights.metrics["vocabulary"])
            for i, name in enumerate(weight_cols)
        ]
        best = F.max(array_max(array(*scores)))
        return with_topics.groupBy("page_id").agg(best["topic"].alias("topic"))

    def _topic_blocks(self) -> ScratchTable:
        """Group topics and their totals into blocks. The `width` metric is the max block size."""
        totals = self.counts.groupBy("topic").agg(F.sum("cnt").alias("total"))
        block = expr(f"(pos - 1) div {TOPICS_PER_BLOCK} AS block")
        topics = sort_array(collect_list(struct("topic", "total"))).alias("topics")
        blocks = number_rows(totals, ["topic"]).groupBy(block).agg(topics)
        return write_scratch(
            blocks, size=total_bytes(blocks), width=F.max(size("topics"))
        )

    def _weights(self, blocks: ScratchTable, weight_cols: list[str]) -> ScratchTable:
        """Pivot the topic weights into `weight_cols`, with one row per `word` and `block`.

        Every word has a row in the first block, which is used to count a title's known words. The
        `vocabulary` metric is the number of those rows.
        """
        topic_slots = blocks.rows.select(
            "block", posexplode("topics.topic").alias("lane", "topic")
        )
        # An exploded row takes less than twice the bytes of its topic's entry in the block.
        slot_counts = side_join(
            self.counts, topic_slots, ["topic"], size=2 * blocks.metrics["size"]
        )
        known_words = self.counts.select("word", lit(0).alias("block"))
        weight = (
            rint(log1p(col("cnt") / SMOOTHING) / _QUANTIZATION_STEP)
            * _QUANTIZATION_STEP
        )
        weight_aggs = [
            F.max(when(col("lane") == i, weight)).alias(name)
            for i, name in enumerate(weight_cols)
        ]
        entries = slot_counts.unionByName(known_words, allowMissingColumns=True)
        pivoted = entries.groupBy("word", "block").agg(*weight_aggs)
        return write_scratch(
            pivoted, size=total_bytes(pivoted), vocabulary=count_if(col("block") == 0)
        )
