"""Test that batch loads and streaming jobs avoid redundant table scans."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from plantledger.operators import positions
from plantledger.plans.config import RunConfig
from plantledger.sources.schemas import LOAD_TIME, VERSION_TIME
from plantledger.sources.tables import read_messages
from plantledger.streaming.ledger import LedgerStream
from tests.support import ledger_row, message, collect_sorted_tuples, utc, write_tables

RUN_CONFIG = RunConfig(utc(2025, 10, 2, 2))


def get_scanned_files(df):
    """Return the input files of every scan in the plan. A file scanned twice is listed twice."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    relations = [
        scan.relation() for scan in scans if scan.nodeName() == "LogicalRelation"
    ]
    return [file for relation in relations for file in relation.inputFiles()]


@pytest.fixture
def probes(spark, monkeypatch):
    """Record each DataFrame on which count() or collect() is called. Writes are not recorded."""
    recorded_dfs, df_class = [], type(spark.range(0))

    def make_spy(action):
        def spy(df):
            recorded_dfs.append(df)
            return action(df)

        return spy

    for method_name in ("count", "collect"):
        monkeypatch.setattr(
            df_class, method_name, make_spy(getattr(df_class, method_name))
        )
    return recorded_dfs


def test_batch_is_counted_once_and_result_scans_each_data_file_once(
    spark, tmp_path, probes
):
    null_version = {VERSION_TIME: None}
    existing_rows = [
        ledger_row(1),
        ledger_row(1),
        ledger_row(2, **null_version),
        ledger_row(None),
    ]
    messages = [
        *map(message, (1, 1, 2, None)),
        message(3, **null_version, **{LOAD_TIME: None}),
    ]
    source_dir = write_tables(tmp_path, txn_messages=messages, txn_ledger=existing_rows)
    job = LedgerStream(spark, f"{tmp_path}/job", source_dir)
    job.process(read_messages(spark, source_dir), 0)
    plans = [df._jdf.queryExecution().analyzed().toString() for df in probes]
    # Expect one pass over the batch's messages and one over the resulting changes.
    assert sum(VERSION_TIME in plan for plan in plans) == 2

    assert collect_sorted_tuples(job.result(), "id", "action") == [
        (None, "inserted"),
        (None, "kept"),
        (1, "updated"),
        (1, "updated"),
        (2, "kept"),
        (3, "inserted"),
    ]
    scan_counts = Counter(
        file for file in get_scanned_files(job.result()) if "/replaced-" not in file
    )
    assert set(scan_counts.values()) == {1}


def test_empty_batch_preserves_existing_rows(spark, tmp_path):
    source_dir = write_tables(tmp_path, txn_ledger=[ledger_row(1)])
    job = LedgerStream(spark, f"{tmp_path}/job", source_dir)
    job.process(read_messages(spark, source_dir), 0)
    assert collect_sorted_tuples(job.result(), "id", "action") == [(1, "kept")]


def test_table_stats_blocks_and_key_range_ignore_count_filter(spark, tmp_path):
    spark.range(0, 70_000, numPartitions=2).write.parquet(f"{tmp_path}/rows")
    df = spark.read.parquet(f"{tmp_path}/rows")
    assert positions.compute_table_stats(
        df, "id", col("id") < 5
    ) == positions.TableStats(5, 4, (0, 69_999))
    assert positions.compute_table_stats(
        df.filter("id < 0"), "id"
    ) == positions.TableStats(0, 0, (None, None))
