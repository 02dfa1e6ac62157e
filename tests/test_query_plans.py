"""Test the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from pantrylens.clustering.scoring import label
from pantrylens.operators.cleaning import clean
from pantrylens.queries import clusters, deliveries, ingestion, labels, profiling
from pantrylens.queries.dataset import Dataset
from pantrylens.sources.rules import read_rules
from tests.support import get_physical_plan, settings


@pytest.fixture(autouse=True)
def untruncated_plans(spark):
    limits = {
        "spark.sql.maxMetadataStringLength": "99999",
        "spark.sql.debug.maxToStringFields": "999",
    }
    with settings(spark, limits):
        yield


def test_cleaning_and_scoring_avoid_shuffle_and_prune_columns(spark, data_dir):
    dataset = Dataset(spark, data_dir)
    cleaned_df = clean(
        dataset.table("products_raw"),
        read_rules(spark, dataset.location("nutrient_rules")),
    )
    plan = get_physical_plan(
        label(cleaned_df.filter("creator = 'x'"), dataset.models["current"], "_id")
    )
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan
    assert plan.count("ArrowEvalPython") == 1
    assert "EqualTo(creator,x)" in plan
    (columns,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert len(columns.split(",")) == 123


@pytest.mark.parametrize(
    "query", [labels.cluster_top_words, labels.cluster_category_purity]
)
def test_unbounded_tables_are_not_broadcast_even_when_small(spark, data_dir, query):
    assert "Broadcast" not in get_physical_plan(query(spark, data_dir))


@pytest.mark.parametrize(
    "query", [clusters.cluster_representatives, labels.cluster_top_words]
)
def test_top_n_limit_is_applied_before_shuffle(spark, data_dir, query):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_physical_plan(query(spark, data_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        profiling.table_shape,
        profiling.nutrient_quality_report,
        profiling.column_cardinality_approx,
        deliveries.slice_delivery_audit,
        clusters.model_agreement,
    ],
)
def test_reports_scan_once_and_aggregate_before_shuffle(spark, data_dir, query):
    plan = get_physical_plan(query(spark, data_dir))
    assert plan.count("FileScan") == 1
    assert "partial_" in plan
    assert not re.search("CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize(
    "query", [ingestion.collection_schema, ingestion.collection_scan]
)
def test_optimizer_does_not_duplicate_json_parsing(spark, data_dir, query):
    assert get_physical_plan(query(spark, data_dir)).count("parseJson") == 1


@pytest.mark.parametrize(
    "query",
    [
        deliveries.assemble_features,
        deliveries.prediction_post_audit,
        deliveries.slice_delivery_audit,
    ],
)
def test_json_array_plan_has_one_parse_and_two_fallbacks(spark, data_dir, query):
    assert get_physical_plan(query(spark, data_dir)).count('{"sealed":') == 3
