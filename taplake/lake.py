"""Storage layout of a lake under a single root path."""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from taplake.runtime import generate_scratch_path, generate_unique_name
from taplake.sources import files
from taplake.sources.bronze import BronzeLayer
from taplake.sources.fields import read_registered_fields
from taplake.sources.gold import TABLE_NAME, GoldTable
from taplake.sources.ledger import Ledger
from taplake.sources.silver import SilverLayer


@dataclass(frozen=True)
class Lake:
    """The bronze, silver and gold layers and the ledger under `root`, with the gold table registered in `database`."""

    spark: SparkSession
    root: str
    database: str = "taplake"

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Lake":
        """Create an empty lake in the cluster's shared scratch folder."""
        return cls(
            spark, generate_scratch_path(spark, label), generate_unique_name("taplake")
        ).declare()

    def declare(self) -> "Lake":
        """Create the database and the gold table if they do not exist."""
        gold = self.gold
        location = files.qualify_path(self.spark, f"{self.root}/database")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION :location",
            {"location": location},
        )
        files.make_folder(self.spark, f"{self.root}/gold")
        gold.declare(f"{self.root}/gold")
        return self

    def attach(self) -> "Lake":
        """Re-register an existing gold table in a session that has no persistent metastore."""
        if not self.gold.exists() and "gold" in files.list_child_names(
            self.spark, self.root
        ):
            self.declare().gold.create_views()
        return self

    def added_fields(self) -> StructType:
        """Return the fields added to the lake's original sixteen-field schema."""
        return read_registered_fields(self.spark, f"{self.root}/gold")

    @property
    def bronze(self) -> BronzeLayer:
        return BronzeLayer(self.spark, f"{self.root}/bronze")

    @property
    def silver(self) -> SilverLayer:
        return SilverLayer(self.spark, f"{self.root}/silver", self.added_fields())

    @property
    def gold(self) -> GoldTable:
        return GoldTable(self.spark, f"{self.database}.{TABLE_NAME}")

    @property
    def ledger(self) -> Ledger:
        return Ledger(self.spark, f"{self.root}/ledger")
