"""Record linkage for brewery ids: concurrent duplicate listings and re-registrations under a new id."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, lag, row_number, struct

from taplake.functions.text import ascii_lower, extract_digits
from taplake.operators.calendar import with_snapshot_order
from taplake.operators.components import connected_components, label_components
from taplake.operators.joins import lookup_join
from taplake.operators.records import filter_not_null
from taplake.runtime import materialize

# A phone number or website shared by more than this many ids is treated as a placeholder and ignored.
PLACEHOLDER_ID_THRESHOLD = 20


def cluster_by_contact(
    listings: DataFrame, max_ids_per_key: int = PLACEHOLDER_ID_THRESHOLD
) -> DataFrame:
    """Cluster listings (one row per id) that are transitively linked by a shared phone number or website.

    Each id is linked only to the smallest id with the same match key, so the edge count stays linear.
    """
    contacts = materialize(
        listings.select(
            "id_brewery",
            extract_digits("phone").alias("phone"),
            ascii_lower("url_website").alias("site"),
        )
    )
    match_keys = contacts.unpivot(
        "id_brewery", ["phone", "site"], "kind", "key"
    ).filter(col("key") != "")
    shared_keys = (
        match_keys.groupBy("kind", "key")
        .agg(F.min("id_brewery").alias("a"), count("*").alias("holders"))
        .filter(col("holders").between(2, max_ids_per_key))
    )
    edges = lookup_join(match_keys, shared_keys, ["kind", "key"]).select(
        "a", col("id_brewery").alias("b")
    )
    components = connected_components(
        contacts.select("id_brewery"), "id_brewery", edges
    )
    return label_components(components, "id_brewery", "cluster_id", "cluster_size")


def build_succession_chains(snapshots: DataFrame) -> DataFrame:
    """Trace each id back to the original id of the same brewery.

    An id succeeds another if it first appears in the snapshot immediately after the other's last, with
    the same name and city, and the match is one-to-one.
    """
    observation = struct("source_date", "name_brewery", "name_city")
    spans = filter_not_null(snapshots, "id_brewery").groupBy("id_brewery")
    spans = materialize(
        spans.agg(F.min(observation).alias("first"), F.max(observation).alias("last"))
    )
    join_keys = ["source_date", "name_brewery", "name_city"]

    def get_unambiguous_ids(candidates: DataFrame, id_alias: str) -> DataFrame:
        valid_candidates = candidates.filter(
            (col("name_brewery") != "") & (col("name_city") != "")
        )
        id_counts = valid_candidates.groupBy(*join_keys).agg(
            F.min("id_brewery").alias(id_alias), count("*").alias("ids")
        )
        return id_counts.filter(col("ids") == 1).drop("ids")

    last_seen = with_snapshot_order(spans.select("id_brewery", "last.*"), snapshots)
    predecessors = get_unambiguous_ids(
        last_seen.withColumn("source_date", col("next_date")), "a"
    )
    successors = get_unambiguous_ids(spans.select("id_brewery", "first.*"), "b")
    edges = predecessors.join(successors, join_keys).select("a", "b")
    vertices = spans.select("id_brewery", col("first.source_date").alias("first_seen"))

    # Ids in a chain never overlap in time, so the number of snapshots bounds the window partition size.
    chain_window = Window.partitionBy("component").orderBy("first_seen")
    return connected_components(vertices, "id_brewery", edges).select(
        "id_brewery",
        lag("id_brewery").over(chain_window).alias("predecessor_id"),
        first("id_brewery").over(chain_window).alias("original_id"),
        (row_number().over(chain_window) - 1).alias("generation"),
        first("first_seen").over(chain_window).alias("registered_on"),
    )
