"""Tests for shuffle avoidance, lossless packing and compression of wide message and ledger rows."""

import re
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id

from plantledger.audits.rebuild import compare_with_rebuilt
from plantledger.operators import positions
from plantledger.operators.layout import (
    cluster_by_reference,
    pack_columns,
    unpack_columns,
)
from plantledger.plans.config import RunConfig
from plantledger.plans.staging import build_stage_rows, stage_run
from plantledger.sources.published import VersionedTable
from plantledger.sources.schemas import MESSAGE_SCHEMA
from plantledger.sources.staging_area import StagingArea
from plantledger.sources.tables import Sources
from plantledger.streaming.replay import replay
from tests.odd_tables import write_edge_case_tables
from tests.support import (
    create_df,
    sort_rows,
    ledger_row,
    message,
    collect_sorted_tuples,
    utc,
    write_tables,
)

RUN_CONFIG = RunConfig(utc(2025, 10, 2, 2))


@pytest.fixture
def written(monkeypatch):
    """Capture the physical plan of each Parquet write, keyed by output path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, *args, **options):
        plans[path] = writer._df._jdf.queryExecution().executedPlan().toString()
        original_write(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def test_ledger_comparison_is_exact_and_uses_single_sort_merge_join(
    spark, tmp_path, written
):
    # The control characters are synthetic test data.
    value_pairs = [
        (None, "\x1e"),
        ("", None),
        ("a\x1fb", "a\x1fb"),
        ("a\x1f", "a"),
        ("a\0", "a "),
    ]
    stored_df, rebuilt_df = (
        Sources(spark, write_tables(tmp_path / str(side), txn_ledger=rows))[
            "txn_ledger"
        ]
        for side in (0, 1)
        for rows in [
            [ledger_row(id, uom_code=pair[side]) for id, pair in enumerate(value_pairs)]
        ]
    )
    counts_df = compare_with_rebuilt(stored_df, rebuilt_df, str(tmp_path))
    assert re.findall(r"(\w+Join) .*LeftOuter", "".join(written.values())) == [
        "SortMergeJoin"
    ]
    assert counts_df.count() == 163
    assert collect_sorted_tuples(counts_df.filter("equal_rows != 5")) == [
        ("same_version", "uom_code", 1, 1, 1, 2, 0)
    ]
    differences = collect_sorted_tuples(
        VersionedTable(spark, f"{tmp_path}/differences").read()
    )
    assert differences == [(id, "uom_code", *value_pairs[id]) for id in (0, 1, 3, 4)]


@pytest.mark.parametrize(
    "kind", ["files", "files without broadcasts", "huge files", "computed"]
)
def test_unmatched_rows_are_compared_without_shuffle(
    spark, scattered, tmp_path, monkeypatch, written, kind
):
    session = scattered if kind == "files without broadcasts" else spark
    stored_values = [(1, "a"), (1, "b"), (2, "a"), (2, None), (None, "")]
    rebuilt_values = [(1, "a"), (3, None), (4, ""), (None, None)]
    stored_df, rebuilt_df = (
        Sources(session, write_tables(tmp_path / name, txn_ledger=rows))["txn_ledger"]
        for name, values in (("stored", stored_values), ("rebuilt", rebuilt_values))
        for rows in [[ledger_row(id, uom_code=text) for id, text in values]]
    )
    if kind == "huge files":
        monkeypatch.setattr(positions, "_MAX_BROADCAST_BLOCKS", 0)
    if kind == "computed":
        stored_df = session.createDataFrame(stored_df.toArrow())

    counts_df = compare_with_rebuilt(
        stored_df, rebuilt_df, str(tmp_path), in_files=kind != "computed"
    )
    assert collect_sorted_tuples(
        counts_df.filter("column_name = 'uom_code'").drop("column_name")
    ) == [
        ("rebuilt_only", 2, 0, 1, 0, 4),
        ("same_version", 1, 0, 0, 1, 1),
        ("stored_only", 1, 2, 0, 0, 2),
    ]
    differences = collect_sorted_tuples(
        VersionedTable(session, f"{tmp_path}/differences").read()
    )
    assert differences == [(1, "uom_code", "b", "a")]
    assert collect_sorted_tuples(
        VersionedTable(session, f"{tmp_path}/lost_ids").read()
    ) == [(None,), (2,)]

    [plan] = [plan for plan in written.values() if "LeftOuter" in plan]
    join_types = re.findall(r"BroadcastHashJoin \[_file.*(LeftSemi|LeftAnti)", plan)
    assert join_types == (
        ["LeftSemi"] * 2 + ["LeftAnti"] * 2 if kind.startswith("files") else []
    )
    counts_plan = counts_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("hashpartitioning.*outcomes", counts_plan)


def assert_window_excludes_packed_columns(plans_by_folder):
    plans = [
        plan for folder, plan in plans_by_folder.items() if "/transactions_" in folder
    ]
    assert plans and not any(
        "_packed" in plan[plan.index("Window ") :] for plan in plans
    )


def test_staging_shuffles_full_messages_only_for_clustering(
    scattered, tmp_path, written
):
    sources = Sources(scattered, write_edge_case_tables(tmp_path))
    area = StagingArea(scattered, f"{tmp_path}/staging")
    staged_df = stage_run(sources, area, RUN_CONFIG, ["transactions"])["transactions"]
    assert_window_excludes_packed_columns(written)
    assert len(staged_df.columns) == 124
    assert collect_sorted_tuples(staged_df) == collect_sorted_tuples(
        build_stage_rows(sources, "transactions"), *staged_df.columns
    )


def test_pack_unpack_round_trip_preserves_string_bytes(spark):
    # The control characters and invalid UTF-8 are synthetic test data.
    values = [
        None,
        b"",
        b"a",
        "é".encode(),
        b"\0",
        b"\x1e",
        b"a\x1e",
        b"\x1f",
        b"\xff",
        b"\xc3",
    ]
    binary_df = create_df(
        spark, "a binary, b binary", [(a, b) for a in values for b in values]
    )
    string_df = binary_df.selectExpr("1 AS key", "string(a) AS a", "string(b) AS b")
    for keep_columns in (["key"], ["key", "a"], ["a", "b"]):
        unpacked_df = unpack_columns(
            pack_columns(string_df, keep_columns).repartition(2)
        )
        assert collect_sorted_tuples(
            unpacked_df.selectExpr("binary(a) AS a", "binary(b) AS b")
        ) == collect_sorted_tuples(binary_df)


@pytest.mark.parametrize("broadcast_blocks", [0, 100])
def test_semi_join_positions_matches_rows_across_blocks(
    spark, tmp_path, monkeypatch, broadcast_blocks
):
    monkeypatch.setattr(positions, "_MAX_BROADCAST_BLOCKS", broadcast_blocks)
    spark.range(0, 140_000, numPartitions=2).write.parquet(f"{tmp_path}/rows")
    df = positions.with_position(spark.read.parquet(f"{tmp_path}/rows"))
    matched_df = positions.semi_join_positions(df, df.union(df).filter("id % 3 != 2"))
    assert collect_sorted_tuples(matched_df, "id") == [
        (id,) for id in range(140_000) if id % 3 != 2
    ]


def test_cluster_by_reference_sorts_rows_and_splits_skewed_key(spark):
    df = spark.range(200_000).selectExpr(
        "id", "if(id % 3 = 0, string(id), NULL) AS key"
    )
    clustered_df = cluster_by_reference(df, df, ["key"], "id")
    indexed_keys = collect_sorted_tuples(
        clustered_df.select(monotonically_increasing_id(), "key")
    )
    assert [row[1:] for row in indexed_keys] == sort_rows(
        collect_sorted_tuples(df, "key")
    )
    partition_sizes = collect_sorted_tuples(
        clustered_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert len(partition_sizes) == 4 and max(partition_sizes) < (70_000,)


def codecs(folder):
    footers = map(pq.read_metadata, folder.rglob("*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_publish_uses_zstd_unless_session_sets_codec(spark, tmp_path):
    session = spark.newSession()
    VersionedTable(session, f"{tmp_path}/open").publish(session.range(9))
    session.conf.set("spark.sql.parquet.compression.codec", "snappy")
    VersionedTable(session, f"{tmp_path}/named").publish(session.range(9))
    assert (codecs(tmp_path / "open"), codecs(tmp_path / "named")) == (
        {"ZSTD"},
        {"SNAPPY"},
    )


def test_expiry_sweep_staging_runs_deduplicate_using_only_key_columns(run, written):
    sweep_df = run(
        "staging_expiry_sweep", txn_messages=[message(1), message(1), message(2)]
    )
    assert_window_excludes_packed_columns(written)
    assert (
        collect_sorted_tuples(sweep_df.filter("stage = 'transactions'"), "row_count")
        == [(2,)] * 5
    )


def test_replay_writes_zstd_compressed_landing_files(spark, tmp_path):
    observed_codecs = []
    job = SimpleNamespace(
        spark=spark, columns=MESSAGE_SCHEMA.names, result=lambda: observed_codecs
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    job.catch_up = lambda feed: observed_codecs.extend(
        map(codecs, checkpoint_dir.glob("*/landing"))
    )
    source = write_tables(tmp_path, txn_messages=map(message, range(30)))
    assert replay(job, source) == [{"ZSTD"}] * 3


@pytest.fixture
def fixed_plans(spark):
    """Disable AQE, since adaptive plans only show whole-stage codegen markers after execution."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_position_columns_are_bigint_and_file_digest_collisions_raise(
    spark, tmp_path, monkeypatch
):
    spark.range(0, 4, numPartitions=2).write.parquet(f"{tmp_path}/rows")
    df = positions.with_position(spark.read.parquet(f"{tmp_path}/rows"))
    assert {dtype for _, dtype in df.select(*positions.POSITION).dtypes} == {"bigint"}
    assert collect_sorted_tuples(
        positions.semi_join_positions(df, df.filter("id = 2")), "id"
    ) == [(2,)]
    monkeypatch.setattr(positions, "_digest", lambda path: "0L")
    with pytest.raises(ValueError, match="same digest"):
        positions.semi_join_positions(df, df)
