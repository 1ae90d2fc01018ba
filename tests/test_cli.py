"""End-to-end CLI tests, from a file-backed mock brewery API to a validated day in the gold table."""

import json

import pytest

from taplake.cli import main
from taplake.plans import discover_queries
from taplake.runtime import generate_unique_name
from taplake.schema import EXTRACT_REQUEST
from tests.odd_data import encode
from tests.support import DAY, at, make_df, rows


def test_daily_pipeline_commands_end_to_end(spark, tmp_path, capsys):
    (tmp_path / "meta").write_text('{"total": 2}')
    listing = {"name": "Olm", "brewery_type": "micro", "verified": True}
    (tmp_path / "1").write_text(
        json.dumps([listing | {"id": brewery_id} for brewery_id in "ab"])
    )
    url_args = [
        "--meta-url",
        f"{tmp_path.as_uri()}/meta",
        "--page-url",
        f"{tmp_path.as_uri()}/{{page_number}}",
    ]

    # Use a fresh database for each command to simulate separate processes without a metastore.
    def run(command, *args):
        run.database = generate_unique_name("cli")
        return main(
            [command, *args, "--lake", f"{tmp_path}/lake", "--database", run.database],
            spark,
        )

    assert run("accept", str(DAY)) == 1
    assert run("run", str(DAY)) == 1
    assert run("init") == 0
    assert run("extract", str(DAY), *url_args) == 0
    assert run("run", str(DAY), "--gated") == 0
    assert run("accept", str(DAY)) == 0
    assert run("validate", str(DAY)) == 0
    assert "micro" in capsys.readouterr().out
    assert rows(
        spark.table(f"{run.database}.breweries_agg_type"), "total_breweries"
    ) == [(2,)]
    assert run("delete", str(DAY)) == 0
    assert run("validate", str(DAY)) == 1
    assert run("transform", str(DAY)) == 0
    assert run("accept", str(DAY)) == 0
    assert run("migrate", str(DAY), "--add", "verified boolean") == 0
    assert [run(command, str(DAY)) for command in ("load", "transform")] == [0, 0]
    assert rows(spark.table(f"{run.database}.breweries_all_data"), "verified") == [
        (True,),
        (True,),
    ]
    assert (
        run("extract", str(DAY), *url_args, "--max-pages", "0", "--attempts", "1") == 1
    )
    assert "too_many_pages" in capsys.readouterr().out


def test_serve_loads_gold_from_queued_request(spark, tmp_path, capsys):
    (tmp_path / "meta").write_text('{"total": 2}')
    (tmp_path / "1").write_text('[{"id": "a"}, {"id": "b"}]')
    messages = [
        {"message_id": 1, "payload": encode({"type": "all"})},
        {"message_id": 2, "payload": "%%%"},
    ]
    make_df(
        spark, EXTRACT_REQUEST, messages, feed_id=1, published_at=at(0)
    ).write.parquet(f"{tmp_path}/queue")
    lake_args = [
        "--lake",
        f"{tmp_path}/lake",
        "--database",
        database := generate_unique_name("cli"),
    ]
    url_args = [
        "--meta-url",
        f"{tmp_path.as_uri()}/meta",
        "--page-url",
        f"{tmp_path.as_uri()}/{{page_number}}",
    ]
    serve_args = ["serve", "--queue", f"{tmp_path}/queue", *url_args, *lake_args]
    assert [
        main(command, spark)
        for command in (serve_args, ["init", *lake_args], serve_args)
    ] == [1, 0, 0]
    gold_df = spark.table(f"{database}.breweries_all_data")
    assert sorted(rows(gold_df, "source_date", "id_brewery")) == [
        (DAY, "a"),
        (DAY, "b"),
    ]
    assert "undecodable" in capsys.readouterr().out


def test_invalid_date_exits_with_usage_error(spark, tmp_path):
    with pytest.raises(SystemExit):
        main(["load", "2026-02-30", "--lake", str(tmp_path)], spark)
    assert not list(tmp_path.iterdir())


def test_lists_all_queries_with_descriptions(capsys):
    assert main(["queries"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()


def test_query_command_writes_all_rows(spark, odd_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "snapshot_stats",
                "--data",
                odd_dir,
                "--output",
                f"{tmp_path}/out",
            ],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 11
