"""Join helpers for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table with one row per key, using null-safe equality.

    Adaptive query execution (AQE) broadcasts a small side, or otherwise splits skewed keys across tasks.
    It does neither if the lookup table is aggregated on the same keys, and it skips skew handling if
    the next step groups by them. Packing the keys into a struct forces a separate shuffle for the join.
    """
    join_key = struct(*keys)
    return (
        df.withColumn("_key", join_key)
        .join(lookup_df.withColumn("_key", join_key).drop(*keys), "_key", how)
        .drop("_key")
    )


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, rows_per_bucket: int
) -> DataFrame:
    """Perform a salted inner join, spreading keys that are skewed in `right` across multiple tasks.

    AQE detects skew from a join's input size. Use this when the skew comes from output fan-out instead.
    """
    skewed_keys = right.groupBy(key).count().filter(col("count") > rows_per_bucket)
    skewed_keys = skewed_keys.select(
        key, ceil(col("count") / rows_per_bucket).alias("tiles")
    )
    num_buckets = coalesce("tiles", lit(1))
    replicated_left = lookup_join(left, skewed_keys, [key], "left").withColumn(
        "tile", explode(sequence(lit(0), num_buckets - 1))
    )
    salted_right = lookup_join(right, skewed_keys, [key], "left").withColumn(
        "tile", pmod(xxhash64(*right.columns), num_buckets)
    )
    return (
        replicated_left.drop("tiles")
        .join(salted_right.drop("tiles"), [key, "tile"])
        .drop("tile")
    )
