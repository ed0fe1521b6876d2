"""Tests for physical plan properties that determine job cost on a large archive."""

import re

import pytest

from offerscope.cleaning.offers import read_offers
from offerscope.dashboard import kpis
from offerscope.registry import get_package_queries
from tests.builders import table
from tests.compare import sorted_rows

SINGLE_PLAN_QUERIES = {
    **get_package_queries("cleaning"),
    **get_package_queries("dashboard"),
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", SINGLE_PLAN_QUERIES)
def test_plan_has_no_python_udfs_or_cross_joins(spark, data_dir, plan_of, name):
    plan = plan_of(SINGLE_PLAN_QUERIES[name](spark, data_dir))
    assert not re.search("EvalPython|InPandas|InArrow|Cartesian|NestedLoop", plan)


def test_cleaning_shuffles_once_with_map_side_deduplication(spark, data_dir, plan_of):
    plan = plan_of(read_offers(spark, data_dir))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
    assert "row_number(), 1, Partial" in plan


def test_kpi_scan_prunes_unused_columns(spark, data_dir, plan_of):
    plan = plan_of(SINGLE_PLAN_QUERIES["kpi_top_cities"](spark, data_dir))
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<seq:bigint,id:string,"
        "lieutravail:struct<libelle:string>,salaire:struct<libelle:string>>"
    ]


def test_contract_split_scans_once_and_includes_missing_types_in_total(
    spark, tmp_path, plan_of
):
    path = str(tmp_path / "offers")
    rows = [("a", "CDI"), ("a", "CDI"), (None, "CDD"), ("b", ""), ("c", None)]
    table(spark, "id string, contract_type string", rows).write.parquet(path)
    shares = kpis.contract_split(spark.read.parquet(path))
    assert plan_of(shares).count("ReadSchema") == 1
    assert sorted_rows(shares) == [("CDD", 1, 20.0), ("CDI", 2, 40.0)]


def test_filters_do_not_duplicate_parsing_expressions(spark, data_dir, plan_of):
    condition = "salary_median > 0 AND skills_count > 0 AND is_remote"
    offers = read_offers(spark, data_dir).where(condition)
    plan = plan_of(offers.select("salary_median", "skills", "is_remote"))
    assert plan.count("lower(description") == 1
    assert plan.count("regexp_extract_all") == 1


def test_id_predicate_is_pushed_down_to_scan(spark, data_dir, plan_of):
    plan = plan_of(read_offers(spark, data_dir, where="id = 'x'"))
    assert re.search(r"PushedFilters: .*EqualTo\(id,x\)", plan)
