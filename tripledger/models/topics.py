"""Travel purpose topics, found by clustering the free-text trip reasons.

Short reasons with the same purpose often share no terms, so term counts alone cluster poorly. They
are first projected into a latent semantic space, where terms used in similar contexts lie close
together. Neither the reasons nor the vocabulary are truncated. Each reason is weighted by its share
of trips and its share of cost, so rare but costly purposes are detected as well as common ones.
"""

from __future__ import annotations

from pyspark.ml.feature import Normalizer, StopWordsRemover
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripledger.functions.money import mean_amount, money_sum
from tripledger.functions.text import fold
from tripledger.models.clustering import fit_best_kmeans
from tripledger.models.latent import (
    NUM_HASH_FEATURES,
    fit_latent_components,
    project_onto_components,
)
from tripledger.operators.columns import union_all
from tripledger.operators.ranking import ranking_order, top_k_per_group
from tripledger.runtime import materialize

# Upweight the first sentence: it states the purpose, while the rest is logistics boilerplate.
_OPENING_WEIGHT = 4.0
# Terms far below this fraction of the total weight, such as most place names, carry little signal.
_SMOOTHING = 0.01
_NUM_KEYWORDS = 8


def trip_reason_topics(trips: DataFrame, num_topics: int = 10) -> DataFrame:
    """Return one row per topic with its keywords, trip count, and total and average cost.

    Each trip is counted in exactly one row. Trips whose reason is empty after stop word removal
    share a null ``topic_no``. Duplicate reasons are processed once.
    """
    reasons = trips.groupBy("reason").agg(
        F.count("*").alias("trips"), F.sum("total_amount").alias("cost")
    )
    documents = materialize(
        _with_term_vectors(reasons.withColumn("folded", fold("reason")))
    )
    has_words = F.coalesce(F.size("words") > 0, F.lit(False))
    labelled_df = union_all(
        [
            documents.filter(~has_words),
            _cluster_texts(documents.filter(has_words), num_topics),
        ]
    )

    totals = labelled_df.groupBy("topic_no").agg(
        F.sum("trips").alias("trip_count"), money_sum("cost").alias("total_cost")
    )
    avg_cost = mean_amount(F.col("total_cost"), F.col("trip_count")).alias("avg_cost")
    return totals.join(_top_keywords(labelled_df), "topic_no", "left").select(
        "topic_no", "keywords", "trip_count", "total_cost", avg_cost
    )


def _distinct_words(text: Column) -> Column:
    stop_words = F.lit(" ".join(StopWordsRemover.loadDefaultStopWords("portuguese")))
    words = F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0)
    return F.array_except(words, F.split(fold(stop_words), " "))


def _with_term_vectors(reasons: DataFrame) -> DataFrame:
    """Tokenize each full reason into distinct ``words`` with L2-normalized ``values``."""
    normalized_text = F.col("folded")
    first_sentence_size = F.col("leading")
    first_sentence_words = _distinct_words(
        F.regexp_extract(normalized_text, r"\A[^.!?\n]*", 0)
    )
    norm = F.sqrt(F.size("words") + (_OPENING_WEIGHT**2 - 1) * first_sentence_size)
    values = F.transform(
        "words",
        lambda _, i: F.when(i < first_sentence_size, _OPENING_WEIGHT).otherwise(1.0)
        / norm,
    )
    tokenized_df = reasons.withColumns(
        {
            "words": _distinct_words(normalized_text),
            "leading": F.size(first_sentence_words),
        }
    )
    return tokenized_df.select("trips", "cost", "words", values.alias("values"))


def _cluster_texts(documents: DataFrame, num_topics: int) -> DataFrame:
    """Cluster ``documents``, adding ``topic_no`` and the sample ``weight``."""
    abs_cost = F.abs("cost").cast("double")
    num_documents, total_trips, total_abs_cost = documents.agg(
        F.count("*"), F.sum("trips"), F.sum(abs_cost)
    ).first()
    if num_documents < 2:
        return documents.withColumns({"topic_no": F.lit(0), "weight": F.lit(1.0)})

    weighted_df = documents.withColumns(
        {
            "weight": (F.col("trips") / total_trips + abs_cost / (total_abs_cost or 1))
            / 2,
            "slots": F.transform(
                "words", lambda word: F.pmod(F.hash(word), F.lit(NUM_HASH_FEATURES))
            ),
        }
    )
    projected_df = project_onto_components(
        weighted_df, fit_latent_components(weighted_df, num_topics, _SMOOTHING)
    )
    projected_df = projected_df.withColumn("point", array_to_vector("coordinates"))
    features_df = Normalizer(inputCol="point", outputCol="features").transform(
        projected_df
    )
    features_df = materialize(
        features_df.select(*documents.columns, "weight", "features")
    )
    clustered_df = fit_best_kmeans(features_df, num_topics, weight="weight").transform(
        features_df
    )
    return clustered_df.drop("features").withColumnRenamed("prediction", "topic_no")


def _top_keywords(labelled_df: DataFrame) -> DataFrame:
    """Return each topic's highest-weighted terms as comma-separated ``keywords``."""
    terms = labelled_df.select(
        "topic_no", "weight", F.inline(F.arrays_zip("words", "values"))
    )
    term_weights = terms.groupBy("topic_no", "words").agg(
        F.expr("sum(weight * `values`) AS weight")
    )
    top_terms = top_k_per_group(
        term_weights, ["topic_no"], ranking_order("weight", "words"), _NUM_KEYWORDS
    )
    sorted_terms = F.sort_array(F.collect_list(F.struct("rank_no", "words")))
    return top_terms.groupBy("topic_no").agg(
        F.array_join(sorted_terms["words"], ", ").alias("keywords")
    )
