"""Unsupervised topic discovery for popular posts, by clustering all posts on their words."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, Normalizer, StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itemlake.functions.text import item_tokens
from itemlake.models.features import N_FEATURES, POPULAR_SCORE, build_hashing_tf
from itemlake.operators.ordering import top_k
from itemlake.operators.posts import select_posts
from itemlake.operators.skew import aggregate_for_join, distinct_for_join
from itemlake.scratch import materialize, materialize_measured

N_TOPICS = 10
N_WORDS = 8
SEED = 7

# Posts that contain only stop words are assigned to a separate topic.
_NO_WORDS_DEFAULTS = {"cluster": -1, "typical_words": ""}


def discover_topics(
    items: DataFrame,
    n_topics: int = N_TOPICS,
    n_words: int = N_WORDS,
    popular_score: int = POPULAR_SCORE,
) -> DataFrame:
    """Return one row per topic among popular posts, ranked by share of their total score, with its top-scoring post."""
    popular_posts = assign_topics(items, n_topics, n_words).filter(
        F.col("score") >= popular_score
    )
    topics = popular_posts.groupBy("cluster", "typical_words").agg(
        F.count("*").alias("n_posts"),
        F.sum("score").alias("total_score"),
        F.expr("min_by(id, (-bigint(score), id)) AS best_post_id"),
    )
    return topics.selectExpr(
        "row_number() OVER (ORDER BY total_score DESC, best_post_id) AS topic",
        "typical_words",
        "n_posts",
        "total_score",
        "try_divide(total_score, sum(total_score) OVER ()) AS score_share",
        "best_post_id",
    )


def assign_topics(
    items: DataFrame, n_topics: int = N_TOPICS, n_words: int = N_WORDS
) -> DataFrame:
    """Run k-means on TF-IDF vectors; return each post's ``id``, ``score``, ``cluster`` and its ``typical_words``."""
    posts = select_posts(items).select("id", "score")
    words = materialize(_post_words(items, posts))
    # The number of hash buckets bounds the size of a post's term array, however many replies it has.
    term = F.pmod(F.xxhash64("word"), F.lit(16 * N_FEATURES))
    docs, metrics = materialize_measured(
        words.groupBy("id").agg(F.collect_set(term).alias("terms")), n=F.count("*")
    )
    if not metrics["n"]:
        return posts.withColumns(
            {name: F.lit(value) for name, value in _NO_WORDS_DEFAULTS.items()}
        )

    vectors = _tf_idf(docs)
    model = KMeans(
        k=n_topics, distanceMeasure="cosine", seed=SEED, predictionCol="cluster"
    ).fit(vectors)
    clusters = materialize(model.transform(vectors).select("id", "cluster"))
    clusters_with_words = clusters.join(
        _typical_words(words, clusters, metrics["n"], n_words), "cluster"
    )
    return posts.join(clusters_with_words, "id", "left").fillna(_NO_WORDS_DEFAULTS)


def _post_words(items: DataFrame, posts: DataFrame) -> DataFrame:
    """Return the distinct non-stop words of each post and its direct replies, since a title alone is too sparse."""
    post_texts = items.selectExpr(
        "explode(array(id, parent)) AS id", "title", "text"
    ).join(posts, "id", "left_semi")
    tokenised = post_texts.select(
        "id", F.explode(F.array_distinct(item_tokens())).alias("word")
    )
    content_words = tokenised.filter(
        ~F.col("word").isin(StopWordsRemover.loadDefaultStopWords("english"))
    )
    return distinct_for_join(content_words)


def _tf_idf(docs: DataFrame) -> DataFrame:
    stages = [
        build_hashing_tf("flags"),
        IDF(inputCol="flags", outputCol="weights"),
        Normalizer(inputCol="weights", outputCol="features"),
    ]
    # Add an empty document so that a word present in every post still gets a nonzero IDF.
    empty_doc = docs.sparkSession.range(1).withColumn("terms", F.array())
    return Pipeline(stages=stages).fit(docs.union(empty_doc)).transform(docs)


def _typical_words(
    words: DataFrame, clusters: DataFrame, n_posts: int, n_words: int
) -> DataFrame:
    """Return the words that contribute most to each cluster's KL divergence from the whole corpus."""
    counts = materialize(words.join(clusters, "id").groupBy("cluster", "word").count())
    cluster_share = F.col("count") / F.col("size")
    overall_share = F.col("n_anywhere") / n_posts
    scored = (
        counts.join(
            aggregate_for_join(counts, ["word"], F.sum("count").alias("n_anywhere")),
            "word",
        )
        .join(
            aggregate_for_join(clusters, ["cluster"], F.count("*").alias("size")),
            "cluster",
        )
        .withColumn("divergence", cluster_share * F.log(cluster_share / overall_share))
    )
    top_words = top_k(
        scored, n_words, [F.desc("divergence"), F.asc("word")], ["cluster"]
    ).groupBy("cluster")
    return top_words.agg(
        F.expr(
            "array_join(sort_array(collect_list((rank, word))).word, ', ') AS typical_words"
        )
    )
