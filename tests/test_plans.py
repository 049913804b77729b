"""Plan guards: every query stays JVM-side with equi-joins, and layout
filters and column pruning reach the Parquet scans."""

import os

import pytest

from palletrec import catalog
from palletrec.__main__ import available
from palletrec.operators import pool
from palletrec.sources import tables

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
             "BroadcastNestedLoopJoin"]


def plan_text(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def d(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", sorted(available()))
def test_no_python_or_nested_loops(spark, store_root, d, capsys, name):
    plan = plan_text(available()[name](spark, d), capsys)
    for word in FORBIDDEN:
        assert word not in plan, (name, word)


def test_layout_filters_reach_the_scan(spark, d, capsys):
    plan = plan_text(catalog.sum_lenient_legacy(spark, d), capsys)
    assert "PushedFilters: [IsNotNull(row_no), GreaterThanOrEqual(row_no,3)]" in plan
    assert "loc_bol_number" not in plan.split("ReadSchema:")[1].split("\n")[0]
    plan = plan_text(catalog.sum_strict_erp(spark, d), capsys)
    assert "GreaterThanOrEqual(row_no,5)" in plan


def test_pool_scan_reads_only_used_columns(spark, d, capsys):
    plan = plan_text(catalog.clean_pool_narrow(spark, d), capsys)
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema:")]
    assert schemas and all("reason_description" not in s for s in schemas)
    assert all("umi" not in s for s in schemas)


def test_wide_feed_groups_nothing_after_the_join(spark, d, capsys):
    plan = plan_text(pool.clean_pool_wide(tables.pool_movements(spark, d)), capsys)
    # Operators are listed from the result down: the join comes before any grouping.
    assert plan.index("BroadcastHashJoin") < plan.index("HashAggregate")
