"""Naive Bayes over sparse text features, implemented with joins and aggregations.

The model is a table with one sparse weight vector per feature, so the vocabulary need not fit on
one machine, and scoring shuffles one row per feature regardless of the number of labels. Weights are
integers, so their sums and the resulting predictions do not depend on partitioning.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_union,
    collect_list,
    concat,
    create_map,
    desc,
    exp,
    explode,
    greatest,
    lit,
    log,
    log1p,
    map_entries,
    map_from_entries,
    map_zip_with,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from taplake.operators.joins import lookup_join
from taplake.runtime import materialize

_WEIGHT_SCALE = 1_000_000

# Zero-weight feature added to every row so that the most frequent label is always a candidate.
_FALLBACK_FEATURE = ""


def features(**columns: Column) -> Column:
    """Build an array of 'name=value' features, skipping null values."""
    return array_compact(
        array(
            *[
                concat(lit(f"{name}="), col.cast("string"))
                for name, col in columns.items()
            ]
        )
    )


def _explode_features(df: DataFrame, key_col: str) -> DataFrame:
    return df.select(
        key_col,
        explode(array_union("features", lit([_FALLBACK_FEATURE]))).alias("feature"),
    )


@dataclass(frozen=True)
class NaiveBayes:
    """Naive Bayes model. `weights` has one row per feature, with a `vector` mapping (label, prior) to a weight."""

    weights: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame, smoothing: float) -> "NaiveBayes":
        """Fit the model on a DataFrame with `label` and `features` columns.

        Each feature gets `smoothing` pseudo-counts, distributed according to the label priors,
        which limits the influence of rare features.
        """
        counts = materialize(
            _explode_features(train_df, "label").groupBy("feature", "label").count()
        )
        label_counts = counts.filter(F.col("feature") == _FALLBACK_FEATURE)
        priors = label_counts.select(
            "label",
            (F.col("count") / label_counts.agg(F.sum("count")).scalar()).alias("prior"),
        )
        weight = log1p(F.col("count") / (smoothing * F.col("prior"))) * _WEIGHT_SCALE
        weights = (
            counts.filter(F.col("feature") != _FALLBACK_FEATURE)
            .join(priors, "label")
            .withColumn("weight", weight.cast("long"))
        )
        majority_label = priors.orderBy(desc("prior"), "label").limit(1)
        fallback = majority_label.withColumns(
            {"feature": lit(_FALLBACK_FEATURE), "weight": lit(0).cast("long")}
        )
        vector = map_from_entries(
            collect_list(struct(struct("label", "prior"), "weight"))
        )
        return cls(
            weights.drop("count")
            .unionByName(fallback)
            .groupBy("feature")
            .agg(vector.alias("vector"))
        )

    def posteriors(self, df: DataFrame, key: str) -> DataFrame:
        """Add posterior probabilities as `labels` to a DataFrame with `features` and a unique `key`.

        `labels` is an array of (label, probability) in descending probability, or null if the model is empty.
        Labels never seen with any of the row's features, including the fallback, cannot rank first and are omitted.
        """

        def add_vectors(acc: Column, vector: Column) -> Column:
            return map_zip_with(
                acc, vector, lambda _, left, right: zeroifnull(left) + zeroifnull(right)
            )

        def score_label(entry: Column) -> Column:
            label = entry["key"]["label"]
            prior = entry["key"]["prior"]
            neg_log_score = -log(prior) - entry["value"] / _WEIGHT_SCALE
            return struct(
                neg_log_score.alias("surprise"),
                label.alias("label"),
                prior.alias("prior"),
            )

        matched = lookup_join(_explode_features(df, key), self.weights, ["feature"])
        vectors = matched.groupBy(key).agg(collect_list("vector").alias("vectors"))
        summed = aggregate(
            "vectors",
            create_map().cast(self.weights.schema["vector"].dataType.simpleString()),
            add_vectors,
        )
        ranked = vectors.select(
            key, sort_array(transform(map_entries(summed), score_label)).alias("ranked")
        )
        min_neg_log_score = F.col("ranked")[0]["surprise"]

        def relative_odds(entry: Column) -> Column:
            return exp(min_neg_log_score - entry["surprise"])

        def to_posterior(entry: Column) -> Column:
            return struct(
                entry["label"].alias("label"),
                (relative_odds(entry) / F.col("total")).alias("probability"),
            )

        # Omitted labels still contribute their priors to the normalizing constant.
        omitted_prior = greatest(
            aggregate("ranked", lit(1.0), lambda acc, entry: acc - entry["prior"]),
            lit(0.0),
        )
        total = aggregate(
            "ranked",
            omitted_prior * exp(min_neg_log_score),
            lambda acc, entry: acc + relative_odds(entry),
        )
        labels = ranked.withColumn("total", total).select(
            key, transform("ranked", to_posterior).alias("labels")
        )
        return df.join(labels, key, "left")
