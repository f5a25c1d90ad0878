"""Classifies from context whether "Go", "R" or "C" refers to the programming language.

A logistic regression uses the unigrams and bigrams around each occurrence, plus its letter case. It trains on manual
labels when available. Otherwise it uses weak supervision, with unambiguous aliases as positives and ambiguous words as
negatives, so a context that is common for an ambiguous word but never seen with an unambiguous alias lowers the score.
"""

from collections.abc import Mapping

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itemlake.functions.text import item_cased_tokens, letter_case
from itemlake.models.features import fit_logistic_regression, categorical_feature
from itemlake.operators.mentions import find_mentions, language_phrases
from itemlake.scratch import materialize, materialize_measured

AMBIGUOUS_WORDS = {"go": "Go", "r": "R", "c": "C"}

# L2 regularization strength, relative to the summed loss.
L2_PENALTY = 1.0


def resolve_ambiguous_mentions(
    items: DataFrame,
    aliases: DataFrame,
    labels: DataFrame | None = None,
    ambiguous_words: Mapping[str, str] = AMBIGUOUS_WORDS,
) -> DataFrame:
    """Return one row per item and ``language`` whose ambiguous word appears in the item.

    ``labels`` gives ``is_language`` for each ``item_id``, ``word`` and 1-based ``occurrence``; conflicting labels are
    ignored. ``probability`` is the maximum over the item's occurrences, or 0.5 if no model can be trained.
    ``matched_by_alias`` indicates whether plain alias matching counts the item, so a mismatch with ``is_language``
    marks its false negatives and false positives. A word inside a longer alias resolves to that alias's language.
    """
    occurrences = materialize(_find_occurrences(items, aliases, ambiguous_words))
    unambiguous = occurrences.filter(~F.col("word").isin(*ambiguous_words))
    candidates = _score_candidates(occurrences.filter("candidate"), unambiguous, labels)

    token_offset = F.explode(
        F.sequence("offset", F.col("offset") + F.col("length") - 1)
    ).alias("offset")
    alias_offsets = unambiguous.select("id", "language", token_offset)
    languages_by_offset = alias_offsets.groupBy("id", "offset").agg(
        F.collect_set("language").alias("meant")
    )
    probability = F.expr(
        "coalesce(double(array_contains(meant, language)), probability)"
    )
    matched = occurrences.filter(~F.col("candidate")).select(
        "id", "language", F.lit(True).alias("matched_by_alias")
    )
    return (
        candidates.join(languages_by_offset, ["id", "offset"], "left")
        .groupBy("id", "language")
        .agg(
            F.count("*").alias("n_occurrences"),
            F.round(F.max(probability), 6).alias("probability"),
        )
        .withColumn("is_language", F.col("probability") > 0.5)
        .join(matched.distinct(), ["id", "language"], "left")
        .fillna(False, ["matched_by_alias"])
    )


def _find_occurrences(
    items: DataFrame, aliases: DataFrame, ambiguous_words: Mapping[str, str]
) -> DataFrame:
    """Find every alias and ambiguous word (``candidate``) in the texts, with its context features as ``terms``."""
    word_map = F.map_from_arrays(
        F.lit(list(ambiguous_words)), F.lit(list(ambiguous_words.values()))
    )
    candidates = (
        items.sparkSession.range(1)
        .select(F.explode(word_map))
        .select(F.array("key"), "value", F.lit(True))
    )
    phrases = (
        language_phrases(aliases)
        .withColumn("candidate", F.lit(False))
        .union(candidates)
    )
    phrases = phrases.withColumns(
        {"length": F.size("phrase"), "word": F.array_join("phrase", " ")}
    )
    case = letter_case(F.get("spellings", "offset")).alias("case")
    mentions = find_mentions(
        items.withColumn("spellings", item_cased_tokens()),
        phrases,
        "id",
        "offset",
        case,
        context=2,
    )
    contexts = {"after": F.reverse("before"), "before": F.col("after")}
    ngrams = (
        categorical_feature(side, F.slice(tokens, 1, n))
        for side, tokens in contexts.items()
        for n in (1, 2)
    )
    return mentions.withColumn("terms", F.array("case", *ngrams)).drop(
        "case", "before", "after"
    )


def _score_candidates(
    candidates: DataFrame, unambiguous: DataFrame, labels: DataFrame | None
) -> DataFrame:
    """Add ``probability`` from a model fitted on the first training set that contains both classes."""
    datasets = [
        (
            candidates,
            unambiguous.select("terms", _label(True)).union(
                candidates.select("terms", _label(False))
            ),
        )
    ]
    if labels is not None:
        # Manual labels also allow word-specific weights, so cross each feature with the word.
        crossed_features = F.transform(
            "terms", lambda feature: F.concat("word", feature)
        )
        augmented = candidates.withColumn("terms", F.concat("terms", crossed_features))
        datasets.insert(0, (augmented, _labelled_candidates(augmented, labels)))
    for to_score, examples in datasets:
        examples, metrics = materialize_measured(
            examples, n_examples=F.count("*"), n_kinds=F.count_distinct("label")
        )
        if metrics["n_kinds"] == 2:
            predictions = fit_logistic_regression(
                examples, L2_PENALTY / metrics["n_examples"]
            ).transform(to_score)
            return predictions.select(
                *to_score.columns,
                vector_to_array("probability")[1].alias("probability")
            )
    return candidates.withColumn("probability", F.lit(0.5))


def _labelled_candidates(candidates: DataFrame, labels: DataFrame) -> DataFrame:
    keys = ["id", "word", "occurrence"]
    mean_labels = (
        labels.withColumnRenamed("item_id", "id")
        .groupBy(keys)
        .agg(F.expr("avg(int(is_language)) AS label"))
    )
    numbered = candidates.withColumn(
        "occurrence",
        F.row_number().over(Window.partitionBy(keys[:2]).orderBy("offset")),
    )
    return numbered.join(mean_labels.filter("label IN (0, 1)"), keys).select(
        "terms", "label"
    )


def _label(is_language: bool) -> Column:
    return F.lit(float(is_language)).alias("label")
