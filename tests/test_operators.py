"""Test the operators against brute-force results on data skewed toward one key."""

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from itertools import pairwise
from math import ceil
from random import Random

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from plantledger.operators import intervals
from plantledger.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    lookup_wide_rows,
    is_broadcastable,
    lookup,
)
from plantledger.operators.layout import cluster_by_range, pack_columns, unpack_columns
from plantledger.operators.ordered import (
    with_window_columns,
    percentile,
    compute_value_ranks,
)
from plantledger.operators.ranking import max_row_per_key, latest_snapshot
from plantledger.session import default_settings
from plantledger.sources.scratch import materialize
from tests.support import create_df, sort_rows, collect_sorted_tuples


def day(number: int) -> date:
    return date(1969, 11, 1) + timedelta(days=number)


@pytest.fixture(params=["spark", "scattered"])
def session(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("nulls_match", [False, True])
def test_lookup_is_null_safe_only_when_enabled(session, nulls_match):
    df = create_df(session, "key int", [(1,), (1,), (2,), (None,)])
    lookup_df = materialize(
        create_df(session, "key int, name string", [(1, "one"), (None, "none")])
    )
    result_df = lookup(df, lookup_df, ["key"], nulls_match=nulls_match)
    expected_for_null = "none" if nulls_match else None
    assert collect_sorted_tuples(result_df) == [
        (None, expected_for_null),
        (1, "one"),
        (1, "one"),
        (2, None),
    ]


def test_broadcast_requires_known_size_within_limit(spark):
    materialized_df = materialize(spark.range(1000))
    assert is_broadcastable(materialized_df)
    assert not is_broadcastable(spark.range(1))
    with default_settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        assert not is_broadcastable(materialized_df)
    assert not is_broadcastable(
        materialize(spark.range(1_000_001).select(lit("compresses well")))
    )


def test_lookup_wide_rows_spreads_skewed_key_across_partitions(spark):
    wide_df = create_df(
        spark, "key bigint, name string", [(None, "hot"), (1, "one"), (9, "unwanted")]
    )
    keys_df = spark.range(20_003).selectExpr("if(id < 3, id % 2, NULL) AS key")
    partitioned_rows = collect_sorted_tuples(
        lookup_wide_rows(keys_df, wide_df, ["key"]).select("name", spark_partition_id())
    )
    assert Counter(name for name, _ in partitioned_rows) == {"hot": 20_000, "one": 1}
    assert max(Counter(partitioned_rows).values()) < 6_000


def test_max_row_per_key_ranks_nulls_lowest_and_groups_null_keys(spark):
    rows = [
        (1, None, 9),
        (1, 2, 1),
        (1, 2, 3),
        (1, 2, 3),
        (None, None, 1),
        (None, None, 2),
    ]
    result_df = max_row_per_key(
        create_df(spark, "key int, a int, b int", rows), ["key"], ["a", "b"]
    )
    assert collect_sorted_tuples(result_df) == [(None, None, 2), (1, 2, 3)]


def test_latest_snapshot_ignores_null_dates(spark):
    df = create_df(
        spark, "taken date, n int", [(day(1), 1), (day(2), 2), (day(2), 2), (None, 3)]
    )
    assert collect_sorted_tuples(latest_snapshot(df, "taken"), "n") == [(2,), (2,)]
    assert latest_snapshot(df.filter("n = 3"), "taken").isEmpty()


def test_cluster_by_range_orders_partitions_and_splits_skewed_key(scattered):
    df = scattered.range(0, 8000, numPartitions=8).selectExpr(
        "if(id % 4 = 0, id, 4000) AS key"
    )
    partitioned_rows = collect_sorted_tuples(
        cluster_by_range(df, ["key"]).select(spark_partition_id(), "key")
    )
    assert all(left[1] <= right[1] for left, right in pairwise(partitioned_rows))
    assert max(Counter(partition for partition, _ in partitioned_rows).values()) < 3000


def test_pack_and_unpack_columns_round_trip(spark):
    df = create_df(
        spark, "a string, key int, b date", [("", 1, None), (None, None, day(1))]
    )
    assert len(pack_columns(df, ["key"]).columns) == 2
    assert collect_sorted_tuples(
        unpack_columns(pack_columns(df, ["key"])), *df.columns
    ) == collect_sorted_tuples(df)


def test_window_columns_carry_across_partition_boundaries(scattered):
    rng = Random(1)
    rows = [
        (
            rng.choice([None, "a", "hot", "hot", "hot", "hot", "z"]),
            seq,
            Decimal(f"{seq}e-9"),
            mark,
        )
        for seq in range(500)
        for mark in [seq if rng.random() < 0.01 else None]
    ]
    result_df = with_window_columns(
        create_df(
            scattered, "key string, at int, amount decimal(38,9), mark int", rows
        ),
        ["key"],
        ["at"],
        running={"so_far": "amount"},
        overall={"whole": "at"},
        previous={"last_mark": "mark"},
    )
    expected = []
    for key, seq, _, _ in rows:
        group = [row for row in rows if row[0] == key]
        prior_marks = [
            None,
            *(row[3] for row in group if row[1] < seq and row[3] is not None),
        ]
        running_total = sum(row[2] for row in group if row[1] <= seq)
        expected.append(
            (seq, running_total, sum(row[1] for row in group), prior_marks[-1])
        )
    assert (
        collect_sorted_tuples(result_df, "at", "so_far", "whole", "last_mark")
        == expected
    )


def test_percentiles_are_exact(scattered):
    rng = Random(2)
    groups = {
        size: [rng.randrange(300) for _ in range(size)] for size in (1, 2, 20, 21, 900)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    ranks_df = compute_value_ranks(
        create_df(scattered, "size int, value int", rows), ["size"], "value"
    )
    result_df = ranks_df.groupBy("size").agg(
        *(percentile("value", p).alias(f"p{p}") for p in (50, 95))
    )
    assert collect_sorted_tuples(result_df) == [
        (size, *(sorted(values)[ceil(p * size / 100) - 1] for p in (50, 95)))
        for size, values in groups.items()
    ]


@pytest.fixture(scope="module")
def windows():
    """Return nested, overlapping, gapped, reversed and unbounded intervals, skewed to one key."""
    rng = Random(3)
    rows = [
        ("a", None, day(5), "x"),
        ("a", day(0), None, "x"),
        ("b", day(-5), date.max, None),
    ]
    for _ in range(90):
        start = rng.randrange(120)
        end = start + rng.choice([-2, 0, 1, 2, 3, 3, 25])
        rows.append(
            (rng.choice("abcccccc"), day(start), day(end), rng.choice([None, *"xy"]))
        )
    return rows


def find_covering_windows(windows, key, on):
    return [
        w for w in windows if w[0] == key and w[1] and w[2] and on and w[1] <= on < w[2]
    ]


def lookup_timeline(session, interval_lookup, columns):
    days = [None, date(1, 1, 1), date(2100, 1, 1), date.max, *map(day, range(-10, 160))]
    df = create_df(
        session, "key string, day date", [(k, d) for k in [*"abcd", None] for d in days]
    )
    joined_rows = collect_sorted_tuples(
        interval_lookup.attach(df, ["key"], "day", columns)
    )
    assert len(joined_rows) == df.count()
    return joined_rows


@pytest.mark.parametrize("max_keys, max_rows", [(1000, 100_000), (1000, 20), (2, 50)])
def test_interval_lookup_prefers_latest_start_date(
    session, monkeypatch, windows, max_keys, max_rows
):
    monkeypatch.setattr(intervals, "_MAX_BUCKETED_KEYS", max_keys)
    monkeypatch.setattr(intervals, "_MAX_EXTRA_ROWS", max_rows)
    intervals_df = create_df(
        session, "key string, valid_from date, valid_to date, text string", windows
    )
    interval_lookup = intervals.IntervalLookup(
        intervals.resolve_overlaps(intervals_df, ["key"], "text"), ["key"]
    )
    for key, as_of, *actual in lookup_timeline(
        session, interval_lookup, {"since": "started", "text": "text"}
    ):
        candidates = sort_rows(
            (w[1], w[3]) for w in find_covering_windows(windows, key, as_of)
        )
        assert tuple(actual) == (candidates[-1] if candidates else (None, None))


def test_compute_coverage_counts_active_intervals_per_day(spark, windows):
    intervals_df = create_df(
        spark, "key string, valid_from date, valid_to date, text string", windows
    )
    interval_lookup = intervals.IntervalLookup(
        intervals.compute_coverage(intervals_df, ["key"]), ["key"]
    )
    for key, as_of, depth in lookup_timeline(
        spark, interval_lookup, {"depth": "depth"}
    ):
        assert (depth or 0) == len(find_covering_windows(windows, key, as_of))


def test_resolve_overlaps_handles_many_nested_intervals_for_one_key(spark):
    nested_df = spark.range(32_000).selectExpr(
        "'a' AS key",
        "date_from_unix_date(int(id)) AS valid_from",
        "date_from_unix_date(int(64000 - id)) AS valid_to",
        "id AS value",
    )
    result_df = intervals.resolve_overlaps(nested_df, ["key"], "value")
    actual = collect_sorted_tuples(
        result_df.selectExpr("unix_date(valid_from)", "value")
    )
    assert actual == [(n, min(n, 63_999 - n)) for n in range(64_000) if n != 32_000]


def test_outlier_date_does_not_widen_buckets(spark):
    boundaries = [*map(day, range(100)), date(9999, 1, 1), None]
    rows = [("a", start, end, n) for n, (start, end) in enumerate(pairwise(boundaries))]
    intervals_df = create_df(
        spark, "key string, valid_from date, valid_to date, n int", rows
    )
    interval_lookup = intervals.IntervalLookup(intervals_df, ["key"])
    assert interval_lookup.bucket_bits == 0
    actual = {
        as_of: n
        for key, as_of, n in lookup_timeline(spark, interval_lookup, {"n": "n"})
        if key == "a"
    }
    assert [
        actual[as_of] for as_of in (day(-1), day(7), date(2100, 1, 1), date.max)
    ] == [None, 7, 99, 100]
