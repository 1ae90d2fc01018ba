"""Test the named corpus queries on sample data, edge-case rows and empty tables."""

import pytest

from taplake.llm import queries, queries_sql
from tests.llm.corpus import read_rows, run_sql
from tests.support import bag, get_physical_plan

WITH_SQL = [
    "near_duplicate_groups",
    "top_inner_products",
    "frequent_line_removal",
    "benchmark_overlap",
    "top_collocations",
    "similar_text_groups",
]
WITHOUT_SQL = {
    "license_mentions": "documents",
    "quality_predictions": "documents",
    "packed_pieces": "documents",
    "page_texts": "pages",
    "repeated_span_removal": "documents",
    "toxicity_predictions": "documents",
}


@pytest.mark.parametrize("dataset", ["sample_dir", "odd_corpus", "empty_corpus"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(request, spark, name, dataset):
    data_dir = request.getfixturevalue(dataset)
    result = getattr(queries, name)(spark, data_dir).toArrow()
    expected = run_sql(getattr(queries_sql, name.upper()), data_dir)
    assert (result.schema.names, result.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert bag(result) == bag(expected)


@pytest.mark.parametrize("dataset", ["odd_corpus", "empty_corpus"])
@pytest.mark.parametrize(("name", "source"), WITHOUT_SQL.items())
def test_query_returns_every_source_id(request, spark, name, source, dataset):
    data_dir = request.getfixturevalue(dataset)
    result = getattr(queries, name)(spark, data_dir).toArrow()
    id_column = result.column_names[0]
    assert set(result[id_column].to_pylist()) == {
        row[id_column] for row in read_rows(data_dir, source)
    }
    if "score" in result.column_names:
        assert all(0 <= score <= 1 for score in result["score"].to_pylist())


@pytest.mark.parametrize("name", ["license_mentions", "benchmark_overlap"])
def test_set_join_plans_have_no_python_udfs_or_cross_joins(
    spark, odd_corpus, monkeypatch, name
):
    plans, dataframe_cls = [], type(spark.range(0))
    original_write = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls,
        "write",
        property(lambda df: plans.append(get_physical_plan(df)) or original_write(df)),
    )
    plans.append(get_physical_plan(getattr(queries, name)(spark, odd_corpus)))
    assert len(plans) > 2
    assert not [
        operator
        for operator in ("Python", "Arrow", "Pandas", "RDD", "Cartesian", "NestedLoop")
        if operator in str(plans)
    ]
