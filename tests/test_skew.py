"""Hot keys: the split left join gives exactly the plain left join."""

import os

import pytest
from pyspark.sql import functions as F

from palletrec.operators import compare, erp, legacy, pool
from palletrec.operators.joins import HOT_KEY_ROWS_SETTING, left_join_split_hot_keys
from palletrec.sources import tables

from tests.helpers import as_set


@pytest.fixture()
def tiny_hot_keys(spark):
    spark.conf.set(HOT_KEY_ROWS_SETTING, "3")
    yield
    spark.conf.unset(HOT_KEY_ROWS_SETTING)


def plain(left, right, lk, rk, null_safe):
    cond = left[lk].eqNullSafe(right[rk]) if null_safe else left[lk] == right[rk]
    return left.join(right, cond, "left")


def test_split_join_equals_plain_join_with_a_dominant_key(spark):
    # Made-up rows: key 'H' holds most of the right side, NULL is a key too.
    left = spark.createDataFrame(
        [("H", i) for i in range(5)] + [("C", 10), ("Z", 11), (None, 12), (None, 13)],
        "lk string, lv int")
    right = spark.createDataFrame(
        [("H", j) for j in range(40)] + [("C", 100), ("C", 101), (None, 102)] * 2,
        "rk string, rv int")
    for null_safe in (True, False):
        want = as_set(plain(left, right, "lk", "rk", null_safe))
        got = left_join_split_hot_keys(left, right, "lk", "rk", null_safe, hot_rows=4)
        assert got.columns == ["lk", "lv", "rk", "rv"]
        assert as_set(got) == want


def test_comparisons_unchanged_when_every_key_is_hot(spark, data_root, tiny_hot_keys):
    d = os.path.join(data_root, "odd")
    mv = tables.pool_movements(spark, d)
    wide = pool.clean_pool_wide(mv)
    cl = legacy.clean_legacy(tables.legacy_extract(spark, d))
    ce = erp.clean_erp(tables.erp_extract(spark, d))
    by_po = pool.pool_by_po(wide)
    reports = {
        "by_pool": lambda: compare.pool_vs_legacy_by_pool(wide, cl),
        "by_legacy": lambda: compare.pool_vs_legacy_by_legacy(cl, wide),
        "by_pool_erp": lambda: compare.pool_vs_erp_by_pool(by_po, ce),
        "by_erp": lambda: compare.pool_vs_erp_by_erp(ce, by_po),
    }
    split = {k: as_set(f()) for k, f in reports.items()}
    spark.conf.set(HOT_KEY_ROWS_SETTING, str(10**12))
    for k, f in reports.items():
        assert split[k] == as_set(f()), k


def test_hot_partner_key_is_salted(spark, tiny_hot_keys):
    left = spark.createDataFrame([("H", 1)], "lk string, lv int")
    right = spark.createDataFrame([("H", j) for j in range(30)], "rk string, rv int")
    out = left_join_split_hot_keys(left, right, "lk", "rk", False, hot_rows=3)
    assert out.count() == 30
    assert out.agg(F.countDistinct("rv")).first()[0] == 30
