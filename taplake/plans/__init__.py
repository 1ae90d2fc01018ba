"""Named queries over a dataset directory, each a function of (spark, data_dir) that returns a DataFrame.

Queries that run a job write to a new lake in the cluster's shared directory and return the output read
back from it; the input dataset is never modified. Each module has a matching `<module>_sql` with
reference implementations in plain DuckDB SQL, which the tests compare the queries against.
"""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame

from taplake.plans import (
    bronze,
    coverage,
    directory,
    extraction,
    history,
    layers,
    ledger,
    quality,
    records,
    streams,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Collect the query modules' public functions that return a DataFrame, keyed by name."""
    modules = (
        extraction,
        bronze,
        layers,
        records,
        coverage,
        quality,
        ledger,
        history,
        directory,
        streams,
    )
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__
        and name[0] != "_"
        and function.__annotations__["return"] is DataFrame
    }
