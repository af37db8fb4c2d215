"""Classify pages by topic, using either their titles or their links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, min_by

from pageweave.graph.link_graph import LinkGraph, with_reverse_links
from pageweave.graph.messages import own
from pageweave.graph.propagation import PropagationRule, propagate
from pageweave.graph.smoothing import smooth_labels
from pageweave.learning.holdout import TopicLabels, is_held_out
from pageweave.learning.word_model import WordModel
from pageweave.operators.joins import side_join
from pageweave.operators.words import distinct_title_words, deduplicate_titles
from pageweave.session import get_shuffle_partitions
from pageweave.sources.scratch import materialize


def fit_title_topics(
    titles: DataFrame, stop_words: DataFrame, labels: TopicLabels
) -> WordModel:
    """Fit a naive Bayes topic classifier on the titles of the training pages."""
    examples = deduplicate_titles(titles, "line").join(labels.training, "page_id")
    occurrences = distinct_title_words(examples.select("line", "topic"), stop_words)
    return WordModel.fit(occurrences, labels.commonest)


def predict_title_topics(
    model: WordModel, titles: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Predict each titled page's topic, using the majority topic if none of its words is known."""
    # Each title explodes into many rows, so AQE must not coalesce these small partitions.
    n_partitions = get_shuffle_partitions(titles.sparkSession)
    lines = deduplicate_titles(titles, "line").repartition(n_partitions, "page_id")
    words = distinct_title_words(lines, stop_words)
    predictions = deduplicate_titles(titles).join(
        model.best_topics(words), "page_id", "left"
    )
    return predictions.select(
        "page_id",
        is_held_out("page_id").alias("held_out"),
        coalesce("topic", lit(model.fallback)).alias("predicted_topic"),
    )


def propagate_topic_labels(
    graph: LinkGraph, labels: TopicLabels, voting_steps: int = 3
) -> DataFrame:
    """Predict each page's topic by propagating training labels over the undirected link graph.

    Labels within `voting_steps` hops of a page vote on its topic. A more distant page inherits the
    topic of a neighbor that is closer to a label, with no hop limit. Training pages keep their
    editor-assigned topic, and only pages unreachable from all of them get the majority topic.
    """
    seeds = labels.training.toDF("page", "label")
    voted, unresolved_pairs = smooth_labels(graph, seeds, voting_steps)
    links = with_reverse_links(unresolved_pairs.rows).select("src", "dst")
    pages = materialize(links.select(col("src").alias("page")).distinct())
    frontier = side_join(voted, pages, ["page"], "left_semi").withColumn(
        "active", lit(True)
    )
    inherit_rule = PropagationRule(
        received=[own("label").alias("known"), min_by("label", "src").alias("offered")],
        updated=[
            coalesce("known", "offered").alias("label"),
            isnull("known").alias("active"),
        ],
    )
    propagated = propagate(
        inherit_rule, frontier, links, pages, 2 * unresolved_pairs.count, 2
    )
    predictions = graph.pages.join(seeds.toDF("page", "given"), "page", "left")
    predictions = predictions.join(
        voted.toDF("page", "voted").hint("merge"), "page", "left"
    )
    return predictions.join(propagated, "page", "left").select(
        "page",
        is_held_out("page").alias("held_out"),
        coalesce("given", "voted", "label", lit(labels.commonest)).alias(
            "predicted_topic"
        ),
    )
