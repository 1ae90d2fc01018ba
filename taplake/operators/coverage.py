"""Listing counts, geographic coverage and completeness metrics from the gold table and its presence flags.

Unless stated otherwise, aggregations span all dates, so a brewery is counted once per day listed.
Null keys form their own group.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    rank,
    unix_date,
    when,
    xxhash64,
)

from taplake.functions.ratios import percentage, percentage_sql

# Maps each SQL view over the gold table to its grouping column.
VIEWS = {"breweries_agg_type": "type_brewery", "breweries_agg_state": "name_state"}
PRESENCE_COUNTS = [
    "total_breweries",
    "breweries_with_coordinates",
    "breweries_with_contact",
]

# HyperLogLog (HLL) sketches with 2**14 buckets take at most 8 KB and have a standard error of 0.8%.
_SKETCH_BITS = 14
_LOCATION_COLUMNS = ("name_country", "name_state", "name_city")


def coverage_sql(dimension: str, gold: str) -> str:
    """Build the SQL for a coverage view over the relation `gold`, ordered by descending group size.

    Rows are pre-aggregated by dimension and location so that the three distinct counts run on the
    aggregated rows instead of expanding every input row three times.
    """
    keys = ", ".join(dict.fromkeys((dimension, *_LOCATION_COLUMNS)))
    return f"""
        SELECT {dimension},
               sum(listings) AS total_breweries,
               count(DISTINCT name_country) AS countries_count,
               count(DISTINCT name_state) AS states_count,
               count(DISTINCT name_city) AS cities_count,
               sum(located) AS breweries_with_coordinates,
               {percentage_sql("sum(located)", "sum(listings)")} AS coordinates_percentage,
               sum(reachable) AS breweries_with_contact,
               {percentage_sql("sum(reachable)", "sum(listings)")} AS contact_info_percentage,
               sum(websites) AS breweries_with_website,
               {percentage_sql("sum(websites)", "sum(listings)")} AS website_percentage,
               sum(phones) AS breweries_with_phone,
               {percentage_sql("sum(phones)", "sum(listings)")} AS phone_percentage,
               max(last_day) AS latest_data_date,
               min(first_day) AS earliest_data_date,
               max(last_load) AS last_updated
        FROM (
            SELECT {keys}, count(*) AS listings,
                   count_if(has_coordinates) AS located, count_if(has_contact_info) AS reachable,
                   count(url_website) AS websites, count(phone) AS phones,
                   min(source_date) AS first_day, max(source_date) AS last_day,
                   max(processing_timestamp) AS last_load
            FROM {gold}
            GROUP BY {keys}
        )
        GROUP BY {dimension}
        ORDER BY total_breweries DESC, {dimension} NULLS LAST
    """


def coverage(gold: DataFrame, dimension: str) -> DataFrame:
    """Run the coverage view query on any DataFrame of gold rows, such as a single day's snapshot."""
    return gold.sparkSession.sql(coverage_sql(dimension, "{gold}"), gold=gold)


def _presence_counts() -> list[Column]:
    """Return the base aggregates for coverage reports. They are additive, so they can be rolled up."""
    return [
        count("*").alias("total_breweries"),
        count_if("has_coordinates").alias("breweries_with_coordinates"),
        count_if("has_contact_info").alias("breweries_with_contact"),
    ]


def sum_presence_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in PRESENCE_COUNTS]


def count_by_dimension(gold: DataFrame, dimension: str) -> DataFrame:
    """Count rows per `dimension` value, ordered by descending count, then by value with nulls last."""
    counts = gold.groupBy(dimension).agg(count("*").alias("total_breweries"))
    return counts.orderBy(desc("total_breweries"), asc_nulls_last(dimension))


def type_distribution_by_state(gold: DataFrame) -> DataFrame:
    """Compute each type's row count, distinct brewery count, percentage and rank within each state."""
    state_window = Window.partitionBy("name_state")
    return (
        gold.groupBy("name_state", "type_brewery")
        .agg(
            count("*").alias("total_breweries"),
            count_distinct("id_brewery").alias("unique_breweries"),
        )
        .withColumn("state_total", F.sum("total_breweries").over(state_window))
        .withColumn("percentage", percentage("total_breweries", "state_total"))
        .withColumn(
            "type_rank", rank().over(state_window.orderBy(desc("total_breweries")))
        )
        .drop("state_total")
    )


def monthly_rollup(gold: DataFrame) -> DataFrame:
    """Roll up monthly coverage at four levels: overall, country, state and city.

    `depth` distinguishes subtotals from locations with a null name. Each brewery's daily rows are
    pre-aggregated before being expanded for the grouping sets.
    """
    month_cols = ["year", "month"]
    brewery_counts = gold.groupBy(*month_cols, *_LOCATION_COLUMNS, "id_brewery").agg(
        *_presence_counts()
    )
    grouping_sets = [
        [*month_cols, *_LOCATION_COLUMNS[:depth]]
        for depth in range(len(_LOCATION_COLUMNS) + 1)
    ]
    depth = sum(1 - grouping(name) for name in _LOCATION_COLUMNS).cast("int")
    return (
        brewery_counts.groupingSets(grouping_sets, *month_cols, *_LOCATION_COLUMNS)
        .agg(
            depth.alias("depth"),
            count_distinct("id_brewery").alias("unique_breweries"),
            *sum_presence_counts(),
        )
        .select(
            *month_cols,
            "depth",
            *_LOCATION_COLUMNS,
            "total_breweries",
            "unique_breweries",
            *PRESENCE_COUNTS[1:],
        )
    )


def _trailing_days_window(days: int | None) -> WindowSpec:
    """Return a per-state window over the current date and the preceding `days` calendar days (unbounded if None)."""
    start = Window.unboundedPreceding if days is None else -days
    return (
        Window.partitionBy("name_state")
        .orderBy(unix_date("source_date"))
        .rangeBetween(start, Window.currentRow)
    )


def trend(gold: DataFrame) -> DataFrame:
    """Compute coordinate and contact coverage percentages per state, from daily and rolling 7-day counts."""
    week_window = _trailing_days_window(6)
    return (
        gold.groupBy("source_date", "name_state")
        .agg(*_presence_counts())
        .withColumns(
            {f"week_{name}": F.sum(name).over(week_window) for name in PRESENCE_COUNTS}
        )
        .select(
            "source_date",
            "name_state",
            "total_breweries",
            percentage("breweries_with_coordinates", "total_breweries").alias(
                "coordinates_percentage"
            ),
            percentage("breweries_with_contact", "total_breweries").alias(
                "contact_info_percentage"
            ),
            count("*").over(week_window).cast("int").alias("week_days"),
            percentage("week_breweries_with_coordinates", "week_total_breweries").alias(
                "week_coordinates_percentage"
            ),
            percentage("week_breweries_with_contact", "week_total_breweries").alias(
                "week_contact_percentage"
            ),
        )
    )


def daily_partials(gold: DataFrame) -> DataFrame:
    """Compute the partial aggregates per day, type, state and city used by `summary_by_type`."""
    return gold.groupBy("source_date", "type_brewery", "name_state", "name_city").agg(
        *_presence_counts()
    )


def summary_by_type(partials: DataFrame) -> DataFrame:
    """Aggregate the output of `daily_partials` into exact coverage per type across all dates."""
    city_totals = partials.groupBy("type_brewery", "name_state", "name_city").agg(
        *sum_presence_counts(),
        F.min("source_date").alias("first_day"),
        F.max("source_date").alias("last_day"),
    )
    total, *presence_sums = sum_presence_counts()
    return city_totals.groupBy("type_brewery").agg(
        total,
        count_distinct("name_state").alias("states_count"),
        count_distinct("name_city").alias("cities_count"),
        *presence_sums,
        F.min("first_day").alias("earliest_data_date"),
        F.max("last_day").alias("latest_data_date"),
    )


def _hll_sketch(column: str) -> Column:
    # Hash values first because HLL sketches ignore empty strings, which must be counted here.
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _SKETCH_BITS)


def estimate_distinct_counts(gold: DataFrame) -> DataFrame:
    """Estimate distinct breweries and cities per type and per state in a single scan of the gold table."""
    dimensions = [col("type_brewery").alias("type"), col("name_state").alias("state")]
    return (
        gold.groupBy("type_brewery", "name_state")
        .agg(
            count("*").alias("rows"),
            _hll_sketch("id_brewery").alias("ids"),
            _hll_sketch("name_city").alias("cities"),
        )
        .unpivot(["rows", "ids", "cities"], dimensions, "dimension", "group_value")
        .groupBy("dimension", "group_value")
        .agg(
            F.sum("rows").alias("total_breweries"),
            hll_sketch_estimate(hll_union_agg("ids")).alias("unique_breweries"),
            hll_sketch_estimate(hll_union_agg("cities")).alias("cities_count"),
        )
    )


def daily_sketches(gold: DataFrame) -> DataFrame:
    """Compute the row count and a fixed-size HLL sketch of brewery ids per day and state."""
    return gold.groupBy("source_date", "name_state").agg(
        count("*").alias("record_count"), _hll_sketch("id_brewery").alias("ids")
    )


def rolling_distincts(sketches: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Estimate rolling and cumulative distinct brewery counts per state from the output of `daily_sketches`."""

    def estimate_distinct(days: int | None) -> Column:
        return hll_sketch_estimate(
            hll_union_agg("ids").over(_trailing_days_window(days))
        )

    return sketches.select(
        "source_date",
        "name_state",
        "record_count",
        estimate_distinct(lookback_days).alias("week_breweries"),
        estimate_distinct(None).alias("ever_breweries"),
    )


def frequent_cities(gold: DataFrame, inverse_min_support: int = 500) -> DataFrame:
    """Return cities accounting for at least 1 / `inverse_min_support` of the rows with a non-null city and state.

    Partial aggregation before the shuffle makes exact counts as cheap as a sketch.
    """
    locations = gold.select("name_state", "name_city").dropna()
    return (
        locations.groupBy("name_state", "name_city")
        .agg(count("*").alias("estimated_records"))
        .withColumn("total_records", locations.agg(count("*")).scalar())
        .filter(col("estimated_records") * inverse_min_support >= col("total_records"))
    )
