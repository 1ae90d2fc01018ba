"""Test that retrying partially completed tasks (e.g. after executor loss) causes no data loss or duplicates."""

import json

from pyspark import TaskContext
from pyspark.sql import DataFrame

from taplake.jobs import daily
from taplake.jobs.load import LoadReport
from taplake.jobs.transform import TransformReport
from taplake.operators import linkage
from taplake.operators.records import enrich
from tests.support import (
    DAY,
    bag,
    landed,
    make_page_files,
    make_snapshots,
    read_stored_files,
)


def inject_task_failures(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it yields half a batch."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch[: len(batch) // 2]
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")
            yield batch[len(batch) // 2 :]

    return df.repartition(3).mapInArrow(fail_first_attempt, df.schema)


def test_retried_bronze_write_leaves_complete_pages_and_no_temp_files(spark, lake):
    page_bodies = [json.dumps([{"id": str(page)}]) for page in range(1, 400)]
    lake.bronze.write(
        inject_task_failures(
            make_page_files(spark, [{"file_text": body} for body in page_bodies])
        )
    )
    expected = {
        f"{DAY}/feed=1/page_{page}.json": body.encode()
        for page, body in enumerate(page_bodies, 1)
    }
    assert read_stored_files(lake.bronze.root, "*") == expected


def test_daily_run_counts_and_stores_each_record_once(spark, lake):
    records_df = inject_task_failures(
        landed(spark, [{"id": str(i % 40)} for i in range(100)])
    )
    assert daily.refine(lake, records_df, [DAY]) == [
        daily.DayReport(LoadReport(DAY, 100, 40), TransformReport(DAY, 40, 40, 0))
    ]
    assert bag(lake.gold.read(), "id_brewery") == {(str(i),): 1 for i in range(40)}


def test_gold_partition_is_written_exactly_once(spark, lake):
    enriched_df = enrich(
        make_snapshots(spark, [{"id_brewery": str(i)} for i in range(50)])
    )
    lake.gold.replace_days(inject_task_failures(enriched_df), [DAY])
    assert bag(lake.gold.read()) == bag(enriched_df)


def test_task_retries_do_not_change_clusters(spark):
    listings_df = make_snapshots(
        spark,
        [
            {
                "id_brewery": str(n),
                "phone": str(n // 2),
                "url_website": str((n + 1) // 2),
            }
            for n in range(30)
        ],
    )
    assert bag(
        linkage.cluster_by_contact(inject_task_failures(listings_df)),
        "cluster_id",
        "cluster_size",
    ) == {("0", 30): 30}
