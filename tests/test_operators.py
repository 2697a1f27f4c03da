"""Small operators on frames built by the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from sparkmart.functions.text import coalesce_default, strip_thousands, to_text, upper_text
from sparkmart.operators.columns import (
    MissingColumnError,
    audit_stamp,
    normalize_column_names,
    rename_columns,
    select_rename,
)
from sparkmart.operators.relational import (
    dedupe_rows,
    drop_incomplete_rows,
    filter_any_of,
    full_outer_merge,
    group_count_non_null,
    group_sum,
    row_count,
    sort_asc_nulls_last,
    sort_desc_nulls_first,
    sort_desc_nulls_last,
)

UTC = dt.timezone.utc


def test_row_count_and_dedupe(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k int, v string")
    assert row_count(df).collect()[0]["total_rows"] == 3
    assert dedupe_rows(df).count() == 2
    assert drop_incomplete_rows(df).count() == 2


def test_text_helpers(spark):
    df = spark.createDataFrame([(1, "1,234,5", "gubeng ß"), (None, None, None)], "n int, t string, s string")
    got = df.select(to_text("n"), strip_thousands("t"), coalesce_default("n", 0), upper_text("s")).collect()
    assert tuple(got[0]) == ("1", "12345", 1, "GUBENG SS")
    assert tuple(got[1]) == (None, None, 0, None)


def test_renames_keep_punctuation(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`a b` int, `P (no.)` int, c int")
    assert select_rename(df, [("P (no.)", "Kab/Kota"), ("a b", "x")]).columns == ["Kab/Kota", "x"]
    assert rename_columns(df, {"c": "d"}).columns == ["a b", "P (no.)", "d"]
    assert normalize_column_names(df).columns == ["a_b", "P_(no.)", "c"]
    with pytest.raises(MissingColumnError):
        rename_columns(df, {"zz": "d"})
    clash = spark.createDataFrame([(1, 2)], "`a b` int, a_b int")
    with pytest.raises(ValueError):
        normalize_column_names(clash)


def test_sorts_state_null_order(spark):
    df = spark.createDataFrame([("b", 2), (None, 5), ("a", None), ("c", 2)], "k string, v int")
    assert [r["k"] for r in sort_asc_nulls_last(df, "k").collect()] == ["a", "b", "c", None]
    assert [r["v"] for r in sort_desc_nulls_last(df, "v", ["k"]).collect()] == [5, 2, 2, None]
    assert [r["k"] for r in sort_desc_nulls_last(df, "v", ["k"]).collect()][1:3] == ["b", "c"]
    assert [r["v"] for r in sort_desc_nulls_first(df, "v", ["k"]).collect()] == [None, 5, 2, 2]


def test_sql_style_sum_keeps_null_groups(spark):
    df = spark.createDataFrame([("a", None), (None, 5), (None, 1)], "k string, v bigint")
    got = sorted((tuple(r) for r in group_sum(df, ["k"], "v", null_keys="keep", empty_sum="null").collect()), key=repr)
    assert got == [("a", None), (None, 6)]


def test_count_keyed_after_grouping(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([("x", "p"), ("X", "q"), ("X", None), (None, "r")], "d string, n string")
    got = sorted(
        (tuple(r) for r in group_count_non_null(df, "d", "n", key_after=F.upper(F.col("__key"))).collect()), key=repr
    )
    assert got == [("X", 1), ("X", 1), (None, 1)]


def test_full_outer_merge_fills_defaults(spark):
    left = spark.createDataFrame([("A", 1), (None, 2)], "k string, a bigint")
    right = spark.createDataFrame([("A", 10), ("B", 20), (None, 30)], "k2 string, b bigint")
    got = sorted((tuple(r) for r in full_outer_merge(left, right, "k", "k2", "key", {"a": 0, "b": 0}).collect()), key=repr)
    assert got == [("A", 1, 10), ("B", 0, 20), (None, 0, 30), (None, 2, 0)]


def test_filter_any_of_is_exact(spark):
    df = spark.createDataFrame([("restoran Surabaya",), ("Restoran Surabaya",), ("restoran Surabaya ",)], "s string")
    assert [r[0] for r in filter_any_of(df, "s", ["restoran Surabaya"]).collect()] == ["restoran Surabaya"]


def test_timestamp_stamp_is_one_value(spark):
    at = dt.datetime(2026, 5, 1, 12, 0, 0, 250000, tzinfo=UTC)
    df = spark.createDataFrame([(i,) for i in range(5)], "i int")
    got = {r["extracted_at"].astimezone(UTC) for r in audit_stamp(df, at).collect()}
    assert got == {at}


def test_components_of_long_chains_take_few_rounds(spark, monkeypatch):
    import random

    from sparkmart.operators import components

    written, staged = [], components.staged
    monkeypatch.setattr(components, "staged", lambda df, name: written.append(name) or staged(df, name))
    chain = random.Random(3).sample(range(5000), 5000)
    links = [*zip(chain, chain[1:]), (9001, 9000), (9001, 9001)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == dict.fromkeys(range(5000), 0) | {9000: 9000, 9001: 9000}
    assert written.count("labels") <= 30
