"""Read consistency checks for gold during concurrent reloads."""

from collections import Counter
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql.functions import bit_xor, count, xxhash64
from pyspark.util import inheritable_thread_target

from taplake.operators.records import filter_by_dates
from taplake.sources.gold import GoldTable

OVERLAPPING_RUNS = 4


def day_digests(
    gold: GoldTable, days: list[date]
) -> dict[date, tuple[int, int] | None]:
    """Return each day's row count and id digest from a single query, or None for a day with no rows."""
    digests = (
        filter_by_dates(gold.read(), days)
        .groupBy("source_date")
        .agg(count("*"), bit_xor(xxhash64("id_brewery")))
    )
    return dict.fromkeys(days) | {
        day: (row_count, digest) for day, row_count, digest in digests.collect()
    }


def torn_reads(
    gold: GoldTable, days: list[date], runs: Iterable[Callable[[], object]]
) -> Counter[date]:
    """Execute `runs` concurrently while polling `days` in gold.

    Returns the number of reads per day whose ids matched neither the initial nor the final state.
    """
    before = day_digests(gold, days)
    observed = Counter()
    with ThreadPoolExecutor(OVERLAPPING_RUNS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(gold.spark)(run)) for run in runs
        ]
        while not all(future.done() for future in futures):
            observed.update(day_digests(gold, days).items())
        for future in futures:
            future.result()
    after = day_digests(gold, days)
    torn_counts = Counter()
    for (day, digest), read_count in observed.items():
        torn_counts[day] += read_count * (digest not in (before[day], after[day]))
    return torn_counts
