"""Topic modeling of negative customer reviews."""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    lit,
    lower,
    regexp_extract_all,
    row_number,
    size,
    sqrt,
)

from orderloom.functions.amounts import ratio
from orderloom.functions.sql_text import aggregate
from orderloom.functions.text import join_names
from orderloom.operators.joins import lookup_join, semi_join
from orderloom.session import materialize, materialize_with_metrics
from orderloom.warehouse import Source, open_models

# The topic model stores a weight per topic and feature, so words are hashed into a fixed number of features.
NUM_FEATURES = 2**15
TERMS_PER_TOPIC = 6

_MIN_LIFT = 2
_MIN_Z_SCORE = 2.5


def words(*text_columns: str) -> Column:
    """Tokenize text columns into distinct lowercase words, supporting any Unicode script."""
    text = lower(concat_ws(" ", *text_columns))
    return array_distinct(regexp_extract_all(text, lit(r"[\p{L}\p{M}]+"), 0))


def build_complaint_vocabulary(
    comments: DataFrame, complaints: int, others: int
) -> DataFrame:
    """Return each ``word`` that is significantly more frequent in complaints than in other comments.

    This removes the need for a stop word list and works in any language.
    """
    word_counts = (
        comments.select("is_complaint", explode("words").alias("word"))
        .groupBy("word")
        .agg(count_if("is_complaint").alias("unhappy"), count("*").alias("all"))
    )
    complaint_rate = ratio("unhappy", lit(complaints))
    other_rate = (col("all") - col("unhappy")) / max(others, 1)
    pooled_rate = ratio("all", lit(complaints + others))
    standard_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / max(complaints, 1) + 1 / max(others, 1))
    )
    z_score = ratio(complaint_rate - other_rate, standard_error)
    # With no other comments as a baseline, fall back to every word that occurs in multiple complaints.
    is_significant = (complaint_rate >= _MIN_LIFT * other_rate) & (
        z_score >= _MIN_Z_SCORE
    ) | lit(not others)
    return word_counts.filter(is_significant & (col("unhappy") > 1)).select("word")


def _with_topics(
    complaints: DataFrame, vocabulary: DataFrame, topics: int
) -> DataFrame:
    """Add each complaint's dominant ``topic`` and its terms, or nulls if it has no vocabulary words."""
    tokens = semi_join(
        complaints.select("review_id", explode("words").alias("word")), vocabulary
    )
    tokens, metrics = materialize_with_metrics(
        aggregate(tokens, ["review_id"], words="collect_list(word)"), n="count(*)"
    )
    if not metrics["n"]:
        return complaints.selectExpr(
            "*", "int(NULL) AS topic", "string(NULL) AS topic_terms"
        )
    vectors = HashingTF(
        numFeatures=NUM_FEATURES, inputCol="words", outputCol="features"
    ).transform(tokens)
    # Most features are unused, so keep their prior and random initialization from outweighing the observed words.
    lda_params = {
        "topicConcentration": 1 / NUM_FEATURES,
        "learningOffset": 1 / NUM_FEATURES,
    }
    model = LDA(k=topics, maxIter=20, subsamplingRate=1.0, seed=1, **lda_params).fit(
        vectors
    )
    scored = model.transform(vectors).withColumn(
        "mix", vector_to_array("topicDistribution")
    )
    labelled = materialize(
        scored.selectExpr(
            "review_id", "words", "int(array_position(mix, array_max(mix))) AS topic"
        )
    )

    term_counts = aggregate(
        labelled.selectExpr("topic", "explode(words) AS word"),
        ["topic", "word"],
        uses="count(*)",
    )
    ranked = term_counts.withColumn(
        "rank",
        row_number().over(Window.partitionBy("topic").orderBy(desc("uses"), "word")),
    )
    terms_sql = join_names("sort_array(collect_list(struct(rank, word))).word")
    topic_labels = aggregate(
        ranked.filter(col("rank") <= TERMS_PER_TOPIC), ["topic"], topic_terms=terms_sql
    )
    return complaints.join(
        lookup_join(labelled.drop("words"), topic_labels, "topic"), "review_id", "left"
    )


def review_complaint_topics(
    spark: SparkSession, source: Source, topics: int = 6
) -> DataFrame:
    """Summarize each seller's complaint topics from reviews with a score of 1 or 2.

    Topics are fitted with latent Dirichlet allocation (LDA) over all complaints and labelled with
    ``topic_terms``, the most frequent terms in their complaints.
    Complaints with no vocabulary words get a null topic. A review counts toward every seller on its
    order, and ``complaint_share`` is the topic's fraction of the seller's complaints.
    """
    models = open_models(spark, source)
    score = col("review_score")
    text_columns = ("review_comment_title", "review_comment_message")
    review_columns = ("review_id", "order_id", "review_score")
    reviews = models.table("stg_order_reviews", *review_columns, *text_columns).filter(
        score.between(1, 5)
    )
    tokenized = reviews.select(
        *review_columns,
        (score <= 2).alias("is_complaint"),
        words(*text_columns).alias("words"),
    )
    comments, comment_counts = materialize_with_metrics(
        tokenized.filter(size("words") > 0),
        complaints="count_if(is_complaint)",
        others="count_if(NOT is_complaint)",
    )
    vocabulary = build_complaint_vocabulary(comments, **comment_counts)
    order_topics = (
        _with_topics(comments.filter("is_complaint"), vocabulary, topics)
        .groupBy("order_id", "topic", "topic_terms")
        .agg(count("*").alias("complaints"), F.sum(score).alias("score_sum"))
    )
    shipments = (
        models.table("stg_order_items", "order_id", "seller_id").dropna().distinct()
    )
    return (
        lookup_join(shipments, order_topics, "order_id", how="inner")
        .groupBy("seller_id", "topic", "topic_terms")
        .agg(
            F.sum("complaints").alias("complaint_count"),
            ratio(F.sum("score_sum"), F.sum("complaints")).alias("avg_review_score"),
        )
        .withColumn(
            "complaint_share",
            ratio(
                "complaint_count",
                F.sum("complaint_count").over(Window.partitionBy("seller_id")),
            ),
        )
    )
