"""Evaluate the models on held-out rows. The generated texts are synthetic test data."""

import re
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from itemlake import schemas
from itemlake.models import (
    ambiguous_mentions,
    popularity,
    related_terms,
    topic_classifier,
    topic_discovery,
)
from itemlake.operators.posts import select_posts
from itemlake.plans import learning
from itemlake.sources.dataset import load, load_visible_texts
from tests.builders import make_df, items, values

FILLER_WORDS = [f"filler{i}" for i in range(40)]


@pytest.fixture(scope="module")
def large(data_root):
    return str(data_root / "sf0.1")


def test_topic_classifier_is_accurate_and_saved_model_reproduces_predictions(
    spark, large, tmp_path
):
    posts_df = select_posts(load(spark, large, "forum_items"))
    model_path = str(tmp_path / "model")
    result = topic_classifier.classify_topics(
        posts_df, load(spark, large, "post_labels"), model_path
    )
    assert result.test_accuracy >= 0.7
    assert values(topic_classifier.predict_topics(posts_df, model_path)) == values(
        result.predictions, "id", "predicted_topic"
    )


def test_held_out_labels_do_not_affect_predictions(spark, datasets, tmp_path):
    posts_df = select_posts(load(spark, datasets["sample"], "forum_items"))
    labels_df = load(spark, datasets["sample"], "post_labels")
    corrupted_labels_df = labels_df.withColumn(
        "topic", F.expr("if(item_id % 5 = 0, reverse(topic), topic)")
    )
    baseline_result = topic_classifier.classify_topics(
        posts_df, labels_df, str(tmp_path / "honest")
    )
    corrupted_result = topic_classifier.classify_topics(
        posts_df, corrupted_labels_df, str(tmp_path / "misled")
    )
    assert values(baseline_result.predictions) == values(corrupted_result.predictions)
    assert (baseline_result.test_accuracy >= 0.5, corrupted_result.test_accuracy) == (
        True,
        0,
    )


def test_conflicting_and_null_labels_are_ignored(spark, tmp_path):
    label_rows = [
        (1, "a"),
        (1, "a"),
        (1, None),
        (2, "a"),
        (2, "b"),
        (3, None),
        (5, "c"),
        (99, "d"),
    ]
    labels_df = make_df(
        spark,
        schemas.POST_LABEL_SCHEMA,
        [{"item_id": item_id, "topic": topic} for item_id, topic in label_rows],
    )
    result = topic_classifier.classify_topics(
        items(spark, *({"id": n} for n in (1, 2, 3, 5))),
        labels_df,
        str(tmp_path / "model"),
    )
    assert values(result.predictions) == [
        (1, "train", "a"),
        (2, "unlabelled", "a"),
        (3, "unlabelled", "a"),
        (5, "test", "a"),
    ]


def test_popularity_model_beats_chance_and_predicts_without_outcome_columns(
    spark, large, tmp_path
):
    posts_df = select_posts(load(spark, large, "forum_items"))
    model_path = str(tmp_path / "model")
    result = popularity.train_and_evaluate_popularity(posts_df, model_path)
    assert result.area_under_roc >= 0.65
    new_posts_df = posts_df.join(result.ratings, "id", "left_semi").drop(
        "score", "descendants", "kids"
    )
    expected = dict(values(result.ratings, "id", "probability"))
    assert dict(
        values(popularity.predict_popularity(new_posts_df, model_path))
    ) == pytest.approx(expected)


def test_discovered_topics_agree_with_manual_labels(spark, large):
    clusters_df = topic_discovery.assign_topics(load_visible_texts(spark, large))
    labelled_df = clusters_df.join(
        load(spark, large, "post_labels").dropna().toDF("id", "topic"), "id"
    )
    counts = Counter(values(labelled_df, "cluster", "topic"))
    majority_counts = {cluster: n for (cluster, _), n in reversed(counts.most_common())}
    assert sum(majority_counts.values()) / counts.total() >= 0.6


def test_terms_used_in_same_context_are_related(spark):
    rng = Random(8)
    terms_by_template = {
        "we deploy {} on servers": ["big data", "cloud", "grid"],
        "they cook {} with butter": ["rice", "beans", "kale"],
    }
    texts = [
        " ".join(
            [
                *rng.sample(FILLER_WORDS, 5),
                template.format(rng.choice(terms)),
                *rng.sample(FILLER_WORDS, 5),
            ]
        )
        for template, terms in terms_by_template.items()
        for _ in range(150)
    ]
    key_terms_df = make_df(
        spark,
        schemas.KEY_TERM_SCHEMA,
        [{"term": term} for term in ("Big Data", "rice", "unused", None)],
    )
    related_df = related_terms.related_terms(
        items(spark, *({"id": n, "text": text} for n, text in enumerate(texts))),
        key_terms_df,
        k=2,
    )
    assert values(related_df, "term", "related_term") == [
        ("big data", "cloud"),
        ("big data", "grid"),
        ("rice", "beans"),
        ("rice", "kale"),
    ]


def test_related_terms_group_languages_together_and_topic_words_by_topic(spark, large):
    related_by_term = defaultdict(set)
    for term, related_term in values(
        learning.related_terms(spark, large), "term", "related_term"
    ):
        related_by_term[term].add(related_term)
    languages = set(values(load(spark, large, "language_aliases"), "alias"))
    assert all(
        len(related_by_term[term] & languages) >= 5
        for term in ("java", "python", "rust")
    )
    assert {"syntax", "debugger", "parser"} <= related_by_term["compiler"]
    assert {"orbit", "genome", "telescope"} <= related_by_term["quantum"]


def test_capitalisation_alone_does_not_imply_language_mention(spark, large):
    mentions_df = learning.ambiguous_language_mentions(spark, large).filter(
        "n_occurrences = 1"
    )
    texts_df = load_visible_texts(spark, large).selectExpr(
        "id", "concat_ws(' ', title, text) AS text"
    )
    rows = values(mentions_df.join(texts_df, "id"), "language", "text", "is_language")
    cases = [
        ("R and D", "R", False),
        ("plan C", "C", False),
        ("plain C", "C", True),
        ("ANSI C", "C", True),
    ]
    for phrase, language, expected in cases:
        predictions = [
            is_language
            for name, text, is_language in rows
            if name == language and re.search(f"{phrase}( |$)", text)
        ]
        assert len(predictions) > 50 and predictions.count(expected) >= 0.9 * len(
            predictions
        ), phrase


def test_rarest_word_or_author_still_affects_predictions(spark, tmp_path):
    common_words = " ".join(f"word{i}" for i in range(70_000))
    titles = {
        1: common_words,
        2: common_words,
        3: "rare",
        4: "scarce",
        6: "rare",
        7: "scarce",
    }
    posts_df = items(spark, *({"id": n, "title": title} for n, title in titles.items()))
    labels_df = make_df(
        spark,
        schemas.POST_LABEL_SCHEMA,
        [{"item_id": n, "topic": "ba"[n % 2]} for n in (1, 2, 3, 4)],
    )
    topics_df = topic_classifier.classify_topics(
        posts_df, labels_df, str(tmp_path / "topics")
    ).predictions
    assert values(topics_df.filter("id > 5"), "id", "predicted_topic") == [
        (6, "a"),
        (7, "b"),
    ]

    authored_df = posts_df.withColumns(
        {
            "author": F.col("title"),
            "time": F.expr("if(id > 5, 2000000000, 0)"),
            "score": F.expr("id % 2 * 50"),
        }
    )
    authored_df = authored_df.withColumn("title", F.expr("if(id < 3, title, NULL)"))
    result = popularity.train_and_evaluate_popularity(
        authored_df, str(tmp_path / "ratings")
    )
    probabilities = dict(values(result.ratings, "id", "probability"))
    assert probabilities[6] > probabilities[7]


def test_context_disambiguates_language_names_from_common_words(spark):
    rng = Random(9)

    def make_sentences(count, template, terms):
        return [
            " ".join([*rng.sample(FILLER_WORDS, 6), template.format(rng.choice(terms))])
            for _ in range(count)
        ]

    held_out_texts = {
        True: make_sentences(
            30, "a server written in {} compiles fast", ["Go", "go", "C", "R"]
        )
        + ["try ansi c"],
        False: make_sentences(30, "now let us {} home together", ["go", "Go"])
        + ["written in Objective-C compiles"],
    }
    training_texts = make_sentences(
        200, "a server written in {} compiles fast", ["Rust", "Python", "python"]
    )
    training_texts += make_sentences(
        600, "now let us {} home together", ["walk", "Drive"]
    )
    texts = [*held_out_texts[True], *held_out_texts[False], *training_texts]
    language_by_alias = {
        "rust": "Rust",
        "python": "Python",
        "c": "C",
        "ansi c": "C",
        "objective-c": "Objective-C",
    }
    aliases_df = make_df(
        spark,
        schemas.LANGUAGE_ALIAS_SCHEMA,
        [
            {"alias": alias, "language": name}
            for alias, name in language_by_alias.items()
        ],
    )
    mentions_df = ambiguous_mentions.resolve_ambiguous_mentions(
        items(spark, *({"id": n, "text": text} for n, text in enumerate(texts))),
        aliases_df,
    )

    rows = sorted(mentions_df.collect())
    assert [row.is_language for row in rows] == [True] * 31 + [False] * 31
    assert all(row.matched_by_alias == (row.language == "C") for row in rows)


@pytest.mark.parametrize(
    "query",
    [
        learning.post_topic_classifier,
        learning.popular_post_model,
        learning.post_topic_discovery,
        learning.related_terms,
        learning.ambiguous_language_mentions,
    ],
)
def test_models_handle_edge_case_and_empty_datasets(spark, datasets, query):
    rows = query(spark, datasets["odd"]).collect()
    assert rows and all(None not in row for row in map(tuple, rows))
    assert query(spark, datasets["empty"]).count() == 0
