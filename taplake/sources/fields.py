"""Registry of fields added to the lake's original sixteen through schema evolution.

Each is a marker folder, `_fields/<position>-<name>-<type>`, stored next to the gold data so every process can find it.
"""

import re
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import DataType, StructType

from taplake.functions.json_text import is_json_compatible
from taplake.schema import GOLD, LANDED_RECORD, columns
from taplake.sources import files

# The layers' own columns, plus the intermediate columns used during a load.
_RESERVED_COLUMNS = {*LANDED_RECORD.names, *GOLD.names, "copies", "date"}


def read_registered_fields(spark: SparkSession, location: str) -> StructType:
    """Return the registered fields in registration order."""
    markers = (
        name.split("-", 2)
        for name in files.list_child_names(spark, f"{location}/_fields")
    )
    sorted_fields = sorted(
        (int(position), name, unquote(type_ddl)) for position, name, type_ddl in markers
    )
    return columns(
        **{name: DataType.fromDDL(type_ddl) for _, name, type_ddl in sorted_fields}
    )


def register_fields(spark: SparkSession, location: str, fields: StructType) -> None:
    """Register any new `fields`. Nothing is registered if any field fails validation."""
    registered = {
        field.name.lower(): field.simpleString()
        for field in read_registered_fields(spark, location)
    }
    markers = []
    for field in fields:
        name = field.name
        type_ddl = field.dataType.simpleString()
        if (
            not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII)
            or name.lower() in _RESERVED_COLUMNS
        ):
            raise ValueError(f"{name!r} cannot be the name of a new field")
        if not is_json_compatible(field.dataType):
            raise ValueError(
                f"{name} must be boolean, bigint, double, string or an array of those, not {type_ddl}"
            )
        if name.lower() not in registered:
            markers.append(f"{len(registered)}-{name}-{quote(type_ddl)}")
        if (
            registered.setdefault(name.lower(), field.simpleString())
            != field.simpleString()
        ):
            raise ValueError(
                f"{field.simpleString()} conflicts with the adopted field {registered[name.lower()]}"
            )
    files.make_folders(spark, f"{location}/_fields", markers)
