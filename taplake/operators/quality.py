"""Data quality profiles and checks for daily snapshots. Results are returned as columns for jobs to act on."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    datediff,
    desc,
    explode,
    expr,
    getbit,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    try_divide,
    unix_date,
    when,
)

from taplake.functions.dates import RunDate
from taplake.functions.geo import classify_coordinates
from taplake.functions.ratios import percentage
from taplake.functions.text import is_missing
from taplake.operators.calendar import date_ordered_window, fill_missing_days
from taplake.operators.records import (
    filter_not_null,
    filter_by_dates,
    filter_by_lookback,
)
from taplake.schema import COORDINATES, RECORD_FIELDS

# A snapshot passes with at most one missing id or name per this many rows (a quality score of at least 0.9).
MIN_ROWS_PER_ISSUE = 10
TOP_STATES_LIMIT = 10


def _row_count(alias: str) -> Column:
    return count("*").alias(alias)


def _unique_brewery_count() -> Column:
    return count_distinct("id_brewery").alias("unique_breweries")


def _null_id_count() -> Column:
    return count_if(isnull("id_brewery")).alias("null_ids")


def _missing_key_counts() -> list[Column]:
    return [_null_id_count(), count_if(is_missing("name_brewery")).alias("null_names")]


def _stats() -> list[Column]:
    return [
        _row_count("total_records"),
        _unique_brewery_count(),
        count_distinct("type_brewery").alias("brewery_types"),
        count_distinct("name_state").alias("states_count"),
    ]


def _issue_count() -> Column:
    """Sum the missing ids and names. A row missing both counts twice."""
    return col("null_ids") + col("null_names")


def _quality_score(count_col: str) -> Column:
    return coalesce(1 - try_divide(_issue_count(), col(count_col)), lit(0.0))


def _passes_quality_check(count_col: str) -> Column:
    return (col(count_col) > 0) & (
        _issue_count() * MIN_ROWS_PER_ISSUE <= col(count_col)
    )


def compute_daily_counts(snapshots: DataFrame) -> DataFrame:
    """Count rows, distinct ids and null ids per day."""
    return snapshots.groupBy("source_date").agg(
        _row_count("record_count"), _unique_brewery_count(), _null_id_count()
    )


def snapshot_stats(snapshots: DataFrame) -> DataFrame:
    """Count rows and distinct ids, types and states per day."""
    return snapshots.groupBy("source_date").agg(*_stats())


def null_profile(snapshots: DataFrame) -> DataFrame:
    """Count missing values per day, setting `warning` when missing ids and names exceed 10% of the row count."""
    return (
        snapshots.groupBy("source_date")
        .agg(
            _row_count("total_records"),
            *_missing_key_counts(),
            count_if(isnull("type_brewery")).alias("null_types"),
            count_if(isnull("name_state")).alias("null_states"),
            F.min("processing_date").alias("min_processed_date"),
            F.max("processing_date").alias("max_processed_date"),
        )
        .withColumn("warning", ~_passes_quality_check("total_records"))
    )


def compute_quality_scores(records: DataFrame) -> DataFrame:
    """Compute each day's quality score, 1 - (missing ids + missing names) / rows, and its `passed` flag.

    Deduplication collapses all null ids into one row, so scoring raw records is stricter.
    """
    return (
        records.groupBy("source_date")
        .agg(_row_count("total_records"), *_missing_key_counts())
        .withColumns(
            {
                "quality_score": _quality_score("total_records"),
                "passed": _passes_quality_check("total_records"),
            }
        )
    )


def _acceptance_counts() -> list[Column]:
    return [_row_count("record_count"), _unique_brewery_count(), *_missing_key_counts()]


def _with_check_results(counts: DataFrame) -> DataFrame:
    return counts.withColumns(
        {
            "quality_score": _quality_score("record_count"),
            "data_loaded": col("record_count") > 0,
            "quality_passed": _passes_quality_check("record_count"),
        }
    )


def check_acceptance(gold: DataFrame, run_date: RunDate) -> DataFrame:
    """Return one row showing whether the run date has data and meets the quality threshold. An empty day scores 0."""
    return _with_check_results(
        filter_by_dates(gold, [run_date]).agg(*_acceptance_counts())
    )


def check_acceptance_by_day(gold: DataFrame) -> DataFrame:
    """Return `check_acceptance` results for every calendar day in the table's range, plus its total row count."""
    counts = gold.groupBy("source_date").agg(*_acceptance_counts())
    count_cols = counts.columns[1:]
    full_window = date_ordered_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    table_rows = F.sum("record_count").over(full_window).alias("table_rows")
    return _with_check_results(
        fill_missing_days(counts, count_cols).select(
            "source_date", table_rows, *count_cols
        )
    )


def type_distribution(snapshots: DataFrame) -> DataFrame:
    """Return each type's daily row count and percentage, excluding null types, in descending count order."""
    return (
        filter_not_null(snapshots, "type_brewery")
        .groupBy("source_date", "type_brewery")
        .agg(_row_count("brewery_count"))
        .withColumn(
            "typed", F.sum("brewery_count").over(Window.partitionBy("source_date"))
        )
        .select(
            "source_date",
            "type_brewery",
            "brewery_count",
            percentage("brewery_count", "typed").alias("percentage"),
        )
        .orderBy("source_date", desc("brewery_count"), "type_brewery")
    )


def top_states(snapshots: DataFrame, limit: int = TOP_STATES_LIMIT) -> DataFrame:
    """Return the top states by row count per day, breaking ties by ascending state name."""
    rank_window = Window.partitionBy("source_date").orderBy(
        desc("brewery_count"), "name_state"
    )
    return (
        filter_not_null(snapshots, "name_state")
        .groupBy("source_date", "name_state")
        .agg(_row_count("brewery_count"))
        .select(
            "source_date",
            row_number().over(rank_window).alias("state_rank"),
            "name_state",
            "brewery_count",
        )
        .filter(col("state_rank") <= limit)
    )


def summarize_recent_history(snapshots: DataFrame, run_date: RunDate) -> DataFrame:
    """Count rows and distinct ids per day from a week before the run date onward, newest first."""
    return (
        compute_daily_counts(filter_by_lookback(snapshots, run_date))
        .select(
            col("source_date").alias("process_date"), "record_count", "unique_breweries"
        )
        .orderBy(desc("process_date"))
    )


def _build_section(
    df: DataFrame,
    section: str,
    item_col: str,
    amount_col: str,
    pct_col: str | None = None,
) -> DataFrame:
    return df.select(
        lit(section).alias("section"),
        col(item_col).cast("string").alias("item"),
        col(amount_col).cast("long").alias("amount"),
        (col(pct_col) if pct_col else lit(None)).cast("double").alias("percentage"),
    )


def _unpivot_metrics(metrics: DataFrame, section: str, columns: list[str]) -> DataFrame:
    unpivoted = metrics.select(*[col(name).cast("long") for name in columns]).unpivot(
        [], columns, "item", "amount"
    )
    return _build_section(unpivoted, section, "item", "amount")


def build_stats_section(gold: DataFrame, run_date: RunDate) -> DataFrame:
    """Build the validation report's stats section, which is present even for an empty day."""
    metrics = filter_by_dates(gold, [run_date]).agg(*_stats())
    return _unpivot_metrics(metrics, "stats", metrics.columns)


def build_validation_report(gold: DataFrame, run_date: RunDate) -> DataFrame:
    """Combine the run date's profiles and recent history into rows of section, item and amount."""
    snapshot = filter_by_dates(gold, [run_date])
    history = summarize_recent_history(gold, run_date).unpivot(
        "process_date",
        [
            col("record_count").alias("history_records"),
            col("unique_breweries").alias("history_unique"),
        ],
        "section",
        "amount",
    )
    sections = [
        build_stats_section(gold, run_date),
        _unpivot_metrics(
            null_profile(snapshot),
            "nulls",
            ["null_ids", "null_names", "null_types", "null_states", "warning"],
        ),
        _build_section(
            type_distribution(snapshot),
            "types",
            "type_brewery",
            "brewery_count",
            "percentage",
        ),
        _build_section(
            top_states(snapshot), "top_states", "name_state", "brewery_count"
        ),
        history.select(
            "section", col("process_date").cast("string").alias("item"), "amount"
        ),
    ]
    return reduce(
        lambda acc, section: acc.unionByName(section, allowMissingColumns=True),
        sections,
    )


def check_snapshot_calendar(snapshots: DataFrame) -> DataFrame:
    """Report missing snapshots, row count ratio to the previous snapshot and load delay per calendar day."""
    daily_loads = snapshots.groupBy("source_date").agg(
        _row_count("record_count"),
        datediff(F.max("processing_date"), col("source_date")).alias("load_delay_days"),
    )
    is_missing_day = col("record_count") == 0
    preceding_window = date_ordered_window().rowsBetween(Window.unboundedPreceding, -1)
    previous_snapshot = F.max(
        when(~is_missing_day, struct("source_date", "record_count"))
    ).over(preceding_window)
    return (
        fill_missing_days(daily_loads, ["record_count"])
        .withColumn("previous", previous_snapshot)
        .select(
            "source_date",
            "record_count",
            is_missing_day.alias("missing"),
            col("previous.source_date").alias("previous_date"),
            col("previous.record_count").alias("previous_count"),
            try_divide("record_count", "previous.record_count").alias("change_ratio"),
            "load_delay_days",
        )
    )


def check_coordinate_validity(snapshots: DataFrame) -> DataFrame:
    """Count records by day, country and coordinate validation result."""
    return snapshots.groupBy(
        "source_date", "name_country", classify_coordinates().alias("verdict")
    ).agg(_row_count("records"))


def _count_distinct_values(snapshots: DataFrame) -> DataFrame:
    """Compute the exact count of distinct non-null values per day and record field.

    Most values are unchanged for weeks, so the days on which a value occurs are encoded as a bitmask.
    Each value is then shuffled once per 64-day block instead of once per day.
    """
    # Adding zero normalizes -0.0 to 0.0, so equal numbers cast to the same string.
    string_casts = {name: (col(name) + 0.0).cast("string") for name in COORDINATES}
    epoch_day = unix_date("source_date")
    bitmask_cols = {
        "block": epoch_day - pmod(epoch_day, 64),
        "days": call_function("shiftleft", lit(1).cast("long"), pmod(epoch_day, 64)),
    }
    return (
        snapshots.withColumns(string_casts | bitmask_cols)
        .unpivot(["block", "days"], RECORD_FIELDS, "column_name", "value")
        .filter(isnotnull("value"))
        .groupBy("block", "column_name", "value")
        .agg(bit_or("days").alias("days"))
        .groupBy("block", "column_name", "days")
        .count()
        .withColumn("bit", explode(sequence(lit(0), lit(63))))
        .filter(getbit("days", "bit") == 1)
        .groupBy(
            date_from_unix_date(col("block") + col("bit")).alias("source_date"),
            "column_name",
        )
        .agg(F.sum("count").alias("distinct_count"))
    )


def profile_columns(snapshots: DataFrame) -> DataFrame:
    """Compute null, distinct and empty counts and the maximum length per day and record field."""

    def build_metrics_sql(name: str) -> str:
        empty_count, max_length = (
            ("NULL", "NULL")
            if name in COORDINATES
            else (f"count_if({name} = '')", f"max(length({name}))")
        )
        return (
            f"named_struct('column_name', '{name}', 'null_count', count_if({name} IS NULL), "
            f"'empty_count', bigint({empty_count}), 'max_length', int({max_length}))"
        )

    field_metrics = expr(
        f"array({', '.join(map(build_metrics_sql, RECORD_FIELDS))})"
    ).alias("fields")
    return (
        snapshots.groupBy("source_date")
        .agg(_row_count("total_records"), field_metrics)
        .select("source_date", "total_records", inline("fields"))
        .join(_count_distinct_values(snapshots), ["source_date", "column_name"], "left")
        .fillna(0, ["distinct_count"])
        .select(
            "source_date",
            "column_name",
            "total_records",
            "null_count",
            "distinct_count",
            "empty_count",
            "max_length",
        )
    )


def find_records_missing_required_fields(records: DataFrame) -> DataFrame:
    """Return distinct raw records missing an id or name, with a `reason` and an occurrence count (`copies`)."""
    id_missing = isnull("id")
    name_missing = is_missing("name")
    reason = concat_ws("_", when(id_missing, "no_id"), when(name_missing, "no_name"))
    return (
        records.filter(id_missing | name_missing)
        .groupBy(*records.columns, reason.alias("reason"))
        .agg(_row_count("copies"))
    )
