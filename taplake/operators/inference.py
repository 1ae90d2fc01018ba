"""Imputation of missing brewery types and states, and closure risk prediction."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    get,
    isnotnull,
    isnull,
    lead,
    left,
    lit,
    lower,
    nullif,
    substring,
    trim,
    when,
)

from taplake.functions.dates import RunDate, parse_run_date
from taplake.functions.geo import has_valid_coordinates
from taplake.functions.text import words
from taplake.operators.bayes import NaiveBayes, features
from taplake.operators.history import get_latest_listings
from taplake.operators.records import filter_not_null
from taplake.runtime import materialize

CLOSED_TYPE = "closed"
RISK_HORIZON_SNAPSHOTS = 14

# Listings with these id suffixes are held out from training to evaluate accuracy.
HOLDOUT_ID_SUFFIXES = ("0", "1", "2")

_PRESENCE_FIELDS = ("phone", "url_website", "latitude", "address_line_1")


def _presence_flags() -> dict[str, Column]:
    return {f"has_{name}": isnotnull(name) for name in _PRESENCE_FIELDS}


def _impute(
    listings: DataFrame, target_col: str, feature_array: Column, smoothing: float
) -> DataFrame:
    """Predict `target_col` where it is null and for the holdout set, training on the remaining listings."""
    split = (
        when(isnull(target_col), "unknown")
        .when(substring("id_brewery", -1, 1).isin(*HOLDOUT_ID_SUFFIXES), "test")
        .otherwise("train")
    )
    dataset = materialize(
        listings.select(
            "id_brewery",
            split.alias("split"),
            col(target_col).alias("label"),
            feature_array.alias("features"),
        )
    )
    is_training = col("split") == "train"
    model = NaiveBayes.fit(dataset.filter(is_training), smoothing)
    top_prediction = get("labels", 0)
    return model.posteriors(dataset.filter(~is_training), "id_brewery").select(
        "id_brewery",
        "split",
        col("label").alias("actual"),
        top_prediction["label"].alias("predicted"),
        coalesce(top_prediction["probability"], lit(0.0)).alias("confidence"),
    )


def impute_types(snapshots: DataFrame) -> DataFrame:
    """Predict a listing's type from the name tokens and field presence flags of its latest record."""
    listings = get_latest_listings(
        snapshots, "type_brewery", "name_brewery", *_PRESENCE_FIELDS
    )
    feature_array = concat(words("name_brewery"), features(**_presence_flags()))
    return _impute(
        listings, "type_brewery", feature_array, smoothing=50
    ).withColumnsRenamed({"actual": "actual_type", "predicted": "predicted_type"})


def impute_states(snapshots: DataFrame) -> DataFrame:
    """Predict a listing's state from its city, postal code, country and latitude/longitude grid cells."""

    def grid_cell(degrees: float) -> Column:
        cell = concat_ws(
            " ", floor(col("latitude") / degrees), floor(col("longitude") / degrees)
        )
        return when(has_valid_coordinates(), cell)

    def postal_prefix(length: int) -> Column:
        return concat(
            country, lit(" "), left(nullif("value_postal_code", lit("")), lit(length))
        )

    country = coalesce(trim("name_country"), lit(""))
    feature_array = features(
        country=country,
        city=lower("name_city"),
        postal_code=nullif("value_postal_code", lit("")),
        **{f"postal_area_{length}": postal_prefix(length) for length in (2, 3, 5)},
        **{f"cell_{degrees}": grid_cell(degrees) for degrees in (2, 0.5, 0.1)},
    )
    listings = get_latest_listings(
        snapshots,
        "name_state",
        "longitude",
        "latitude",
        "name_city",
        "value_postal_code",
        "name_country",
    )
    predictions = _impute(listings, "name_state", feature_array, smoothing=20).drop(
        "confidence"
    )
    return predictions.withColumnsRenamed(
        {"actual": "actual_state", "predicted": "predicted_state"}
    )


def closure_risk(
    snapshots: DataFrame, cutoff: RunDate, horizon: int = RISK_HORIZON_SNAPSHOTS
) -> DataFrame:
    """Estimate the probability that each listing open on the cutoff date closes within `horizon` snapshots.

    The per-snapshot closure probability is learned from data up to and including the cutoff.
    Later snapshots are only used to populate `closed_later` for evaluation.
    """
    cutoff_date = lit(parse_run_date(cutoff))
    is_closed = col("type_brewery").eqNullSafe(CLOSED_TYPE)
    feature_array = features(
        type=coalesce("type_brewery", lit("")), **_presence_flags()
    )
    listings = filter_not_null(snapshots, "id_brewery")
    history = listings.filter(col("source_date") <= cutoff_date).select(
        "id_brewery",
        "source_date",
        is_closed.alias("closed"),
        feature_array.alias("features"),
    )
    closes_next = lead("closed").over(
        Window.partitionBy("id_brewery").orderBy("source_date")
    )
    train_df = history.withColumn("label", closes_next).filter(
        ~col("closed") & isnotnull("label")
    )
    open_at_cutoff = history.filter(
        (col("source_date") == cutoff_date) & ~col("closed")
    )

    closure_probability = get(F.filter("labels", lambda entry: entry["label"]), 0)[
        "probability"
    ]
    closed_after_cutoff = (
        listings.filter((col("source_date") > cutoff_date) & is_closed)
        .select("id_brewery", lit(True).alias("closed_later"))
        .distinct()
    )
    return (
        NaiveBayes.fit(train_df, smoothing=1_000)
        .posteriors(open_at_cutoff, "id_brewery")
        .join(closed_after_cutoff, "id_brewery", "left")
        .select(
            "id_brewery",
            (1 - F.pow(1 - coalesce(closure_probability, lit(0.0)), horizon)).alias(
                "risk"
            ),
            isnotnull("closed_later").alias("closed_later"),
        )
    )
