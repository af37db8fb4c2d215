"""Compare WordModel predictions with a reference naive Bayes implementation."""

import math
import random
from collections import Counter

import pytest

from pageweave.learning.word_model import TOPICS_PER_BLOCK, SMOOTHING, WordModel
from pageweave.session import session_settings
from tests.support.compare import collect_by_key
from tests.support.datasets import make_df


def best_topics(spark, training_rows, titles):
    model = WordModel.fit(
        make_df(spark, "word string, topic string", training_rows), None
    )
    words = [(page, word) for page, title in titles.items() for word in title]
    return collect_by_key(
        model.best_topics(make_df(spark, "page_id bigint, word string", words))
    )


def topic_log_probs(title, training_rows):
    """Return the title's unnormalized log-probability for each topic that shares a word with it."""
    counts = Counter(training_rows)
    topic_totals = Counter(topic for _, topic in training_rows)
    vocabulary = {word for word, _ in training_rows}

    def score(topic):
        smoothed_total = topic_totals[topic] + SMOOTHING * len(vocabulary)
        likelihoods = [
            (counts[word, topic] + SMOOTHING) / smoothed_total
            for word in title & vocabulary
        ]
        return math.log(topic_totals[topic] * math.prod(likelihoods))

    return {topic: score(topic) for word, topic in counts if word in title}


@pytest.mark.parametrize(
    "n_topics, limit", [(3, "10m"), (2 * TOPICS_PER_BLOCK + 1, "-1")]
)
def test_predicts_most_likely_topic_for_each_title(spark, n_topics, limit):
    rng = random.Random(3)
    training_rows = [
        (f"w{rng.randrange(150)}", f"t{rng.randrange(n_topics)}") for _ in range(400)
    ]
    titles = {
        page: {f"w{rng.randrange(200)}" for _ in range(1 + page % 5)}
        for page in range(200)
    }
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        predictions = best_topics(spark, training_rows, titles)
    scores = {
        page: topic_log_probs(title, training_rows) for page, title in titles.items()
    }
    assert set(predictions) == {page for page in titles if scores[page]} < set(titles)
    for page, topic in predictions.items():
        assert scores[page][topic] == pytest.approx(
            max(scores[page].values()), abs=1e-5
        )


def test_ties_break_by_topic_descending_within_and_across_blocks(spark):
    training_rows = [("all", f"t{n:02}") for n in range(TOPICS_PER_BLOCK + 2)]
    training_rows += [
        (f"pair{n // 2}", f"t{n:02}") for n in range(TOPICS_PER_BLOCK + 2)
    ]
    predictions = best_topics(spark, training_rows, {1: ["all"], 2: ["pair0"]})
    assert predictions == {1: f"t{TOPICS_PER_BLOCK + 1}", 2: "t01"}
