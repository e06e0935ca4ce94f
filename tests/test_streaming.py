"""Tests for streaming jobs: late messages, corrections, restarts and replayed batches."""

import os
from datetime import date, timedelta
from decimal import Decimal
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from plantledger.plans import queries as repairs
from plantledger.sources.published import VersionedTable
from plantledger.sources.schemas import (
    BUDGET_STANDARD,
    CURRENT_STANDARD,
    LOAD_TIME,
    VERSION_TIME,
)
from plantledger.sources.scratch import scratch_folder
from plantledger.sources.tables import Sources, read_messages
from plantledger.streaming.feed import EventFeed, StuckMessages
from plantledger.streaming.job import read_feed, cache_with_ttl
from plantledger.streaming.ledger import LedgerStream
from plantledger.streaming.replay import replay
from plantledger.streaming.shop_floor import ProductionRuns, ScrapAlerts
from plantledger.streaming.tables import MergeOnReadTable, sum_by_key
from plantledger.streaming.totals import DailyWorkVariance, HourlyPlantCost
from plantledger.streaming.transit import TransitMatching, match_receipts
from tests.support import (
    create_df,
    ledger_row,
    message,
    collect_sorted_tuples,
    utc,
    write_table,
    write_tables,
)

NOON = utc(2025, 7, 1, 12)


def version_time_after_noon(**offset: int) -> dict:
    return {VERSION_TIME: NOON + timedelta(**offset)}


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that lands a new message file and runs a job until it has caught up."""
    landing_dir = tmp_path / "landing"

    def deliver(job, *messages):
        file_index = len(list(landing_dir.glob("*.parquet")))
        write_table(landing_dir / f"{file_index}.parquet", "txn_messages", messages)
        job.catch_up(read_feed(spark, str(landing_dir)))
        return job.result()

    return deliver


@pytest.fixture
def crash(deliver, monkeypatch):
    """Return a helper that delivers messages and fails the job before or after a table commit."""

    def crash(job, table_name: str, *messages, publishes=True):
        original_commit = VersionedTable.commit

        def failing_commit(self, *args):
            version = original_commit(self, *args) if publishes else self.latest()
            if (
                VersionedTable(job.spark, f"{job.target}/{table_name}").latest()
                == version
            ):
                raise OSError("the job is lost")
            return version

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost"
        ):
            patch.setattr(VersionedTable, "commit", failing_commit)
            deliver(job, *messages)

    return crash


def test_cache_with_ttl_reuses_value_and_cleans_up_after_expiry(spark):
    long_ttl_cache = cache_with_ttl(lambda: scratch_folder(spark), timedelta(hours=1))
    assert long_ttl_cache() is long_ttl_cache()

    zero_ttl_cache = cache_with_ttl(lambda: scratch_folder(spark), timedelta(0))
    first, second = zero_ttl_cache(), zero_ttl_cache()
    assert not first.exists() and second.exists() and long_ttl_cache().exists()


def test_merge_on_read_table_skips_replayed_batches_and_auto_compacts(spark, tmp_path):
    table = MergeOnReadTable(
        spark, str(tmp_path), sum_by_key(["key"], ["n"]), compact_every=2
    )
    batch_df = create_df(spark, "key string, n bigint", [(None, 1)])
    assert [table.append(batch_df, batch_id) for batch_id in (0, 1, 1, 0, 2)] == [
        1,
        1,
        0,
        0,
        1,
    ]
    assert collect_sorted_tuples(table.read()) == [(None, 3)]
    assert table.entries().count() == 2

    oldest_path = VersionedTable(spark, str(tmp_path)).current().paths[0]
    table.append(batch_df, 3)
    assert oldest_path in VersionedTable(spark, str(tmp_path)).current().paths
    table.append(batch_df, 4)
    assert collect_sorted_tuples(table.entries(), "n") == [(1,), (4,)]


def test_merge_on_read_table_compacts_history_into_single_entry(spark, tmp_path):
    table = MergeOnReadTable(
        spark, str(tmp_path), sum_by_key(["key"], ["n"]), compact_every=2
    )
    for batch_id in range(7):
        table.append(create_df(spark, "key string, n bigint", [("a", 1)]), batch_id)
    assert collect_sorted_tuples(table.entries(), "n") == [(1,), (6,)]
    assert VersionedTable(spark, str(tmp_path)).current().properties == {"batch_id": 6}


def test_ledger_upserts_reloads_and_ignores_stale_versions_and_replays(
    spark, tmp_path, deliver, crash
):
    source = write_tables(
        tmp_path / "source",
        txn_ledger=[ledger_row(1), ledger_row(1, **version_time_after_noon())],
    )

    def create_job():
        return LedgerStream(spark, f"{tmp_path}/job", source)

    initial_messages = message(1, txn_qty="2", **version_time_after_noon()), message(
        2, txn_qty="2", **{VERSION_TIME: None}
    )
    crash(
        create_job(),
        "ledger",
        *initial_messages,
        message(3, txn_qty="2", **version_time_after_noon()),
    )
    result_df = deliver(
        create_job(),
        message(
            1, txn_qty="3", **version_time_after_noon(), **{LOAD_TIME: utc(2025, 9, 1)}
        ),
        message(2, txn_qty="3", **version_time_after_noon()),
        message(3, txn_qty="3", **version_time_after_noon(days=-1)),
    )
    assert collect_sorted_tuples(result_df, "id", "action", "txn_qty") == [
        (1, "kept", 1),
        (1, "updated", 3),
        (2, "inserted", 3),
        (3, "inserted", 2),
    ]
    assert create_job().ledger.table.current().number == 2


@pytest.mark.parametrize(
    "repair",
    [
        repairs.ledger_clustered_publish,
        repairs.ledger_duplicate_repair,
        repairs.ledger_fx_restatement,
        repairs.ledger_hierarchy_refresh,
    ],
)
def test_reload_updates_ledger_after_repair(spark, tmp_path, deliver, repair):
    source = write_tables(
        tmp_path / "source",
        txn_ledger=[ledger_row(2), ledger_row(3, **version_time_after_noon())],
    )
    job = LedgerStream(spark, f"{tmp_path}/job", source)
    deliver(
        job,
        *(message(id, txn_qty="2", **version_time_after_noon()) for id in (1, 2, 3)),
    )
    repair(spark, Sources(spark, source, txn_ledger=job.ledger.read()), job.target)
    reload_fields = {
        "txn_qty": "3",
        LOAD_TIME: utc(2025, 9, 1),
        **version_time_after_noon(),
    }
    result_df = deliver(job, *(message(id, **reload_fields) for id in (1, 2, 3)))
    expected = [(1, "inserted", 3), (2, "updated", 3), (3, "kept", 1)]
    assert collect_sorted_tuples(result_df, "id", "action", "txn_qty") == expected


def test_batch_input_rows_and_state_updates_do_not_grow_with_history(spark, tmp_path):
    standards = {CURRENT_STANDARD: "25", BUDGET_STANDARD: "20"}

    def measure_batch(history_size):
        folder = tmp_path / str(history_size)
        job = DailyWorkVariance(spark, f"{folder}/job")
        history = [message(id, **standards) for id in range(history_size)]
        write_table(folder / "feed" / "0.parquet", "txn_messages", history)
        feed = read_feed(spark, f"{folder}/feed")
        job.catch_up(feed)

        batch = [
            message(7, txn_qty="3", **standards, **version_time_after_noon()),
            message(8, **version_time_after_noon()),
            history[9],
        ]
        write_table(folder / "feed" / "1.parquet", "txn_messages", batch)
        [query] = job.start(feed, availableNow=True)
        query.awaitTermination()
        expected_hours = (history_size - 2 + 3) * Decimal("0.5")
        assert collect_sorted_tuples(job.result()) == [
            ("P1", date(2025, 7, 1), history_size - 1, expected_hours)
        ]
        return (
            query.lastProgress.numInputRows,
            query.lastProgress.stateOperators[0].numRowsUpdated,
        )

    assert measure_batch(300) == measure_batch(3000) == (3, 1)


def test_correction_retracts_original_cost_after_fx_rate_change(
    spark, tmp_path, deliver
):
    def create_job(ratio):
        fx_rate = {
            "cd_currency": "EUR",
            "dt_effective": date(2025, 1, 1),
            "pc_us_ratio": ratio,
        }
        source = write_tables(tmp_path / ratio, fx_rates=[fx_rate])
        return HourlyPlantCost(spark, f"{tmp_path}/job", source)

    cost_fields = {"ep_cost_amt": "12345678901234.123456789", "ep_currency_code": "EUR"}
    deliver(create_job("3"), message(1, **cost_fields, **version_time_after_noon()))
    totals_df = deliver(
        create_job("1"), message(1, **cost_fields, **version_time_after_noon(minutes=1))
    )
    assert collect_sorted_tuples(totals_df) == [
        ("P1", NOON, 1, 0, Decimal(cost_fields["ep_cost_amt"]))
    ]


@pytest.mark.parametrize("publishes", [False, True])
def test_correction_is_applied_exactly_once_with_crash_before_or_after_commit(
    spark, tmp_path, deliver, crash, publishes
):
    fx_rate = {
        "cd_currency": "EUR",
        "dt_effective": date(2025, 1, 1),
        "pc_us_ratio": "1.5",
    }
    source = write_tables(tmp_path / "source", fx_rates=[fx_rate])
    cost_fields = {"ep_cost_amt": "2", "ep_currency_code": "EUR"}

    def create_job():
        return HourlyPlantCost(spark, f"{tmp_path}/job", source)

    assert collect_sorted_tuples(
        deliver(create_job(), message(1, **cost_fields, **version_time_after_noon()))
    ) == [("P1", NOON, 1, 0, 3)]
    correction = message(
        1, plant="P2", txn_qty="5", **cost_fields, **version_time_after_noon(minutes=61)
    )
    crash(create_job(), "totals", correction, publishes=publishes)
    totals_df = deliver(
        create_job(),
        correction,
        message(1, **cost_fields, **version_time_after_noon(minutes=1)),
    )
    assert collect_sorted_tuples(totals_df) == [
        ("P2", NOON + timedelta(hours=1), 1, 0, Decimal(15))
    ]


def test_late_booking_merges_production_runs_and_duplicates_count_once(
    spark, tmp_path, deliver, crash
):
    def create_job():
        return ProductionRuns(spark, f"{tmp_path}/job")

    def create_booking(minutes):
        return message(
            minutes, work_center_num="W", **version_time_after_noon(minutes=minutes)
        )

    assert (
        collect_sorted_tuples(
            deliver(
                create_job(), create_booking(0), create_booking(60), create_booking(91)
            ),
            "bookings",
        )
        == [(1,)] * 3
    )
    crash(
        create_job(), "slots", create_booking(30), create_booking(30), create_booking(0)
    )
    assert collect_sorted_tuples(
        deliver(create_job(), create_booking(30)), "ended_at", "bookings"
    ) == [
        (NOON + timedelta(minutes=60), 3),
        (NOON + timedelta(minutes=91), 1),
    ]


def test_late_production_clears_scrap_alert(spark, tmp_path, deliver):
    job = ScrapAlerts(spark, f"{tmp_path}/job")
    scrap = [
        message(id, txn_rule_code="51", **version_time_after_noon()) for id in range(3)
    ]
    production = [
        message(id, **version_time_after_noon(hours=-1)) for id in range(3, 12)
    ]
    assert (
        collect_sorted_tuples(deliver(job, *scrap, *production[:8]), "alert")
        == [(True,)] * 4
    )
    assert collect_sorted_tuples(
        deliver(job, *production).filter("alert"), "window_start"
    ) == [(NOON,)]


def test_event_feed_quarantines_rejected_messages_and_keeps_latest_load(
    spark, tmp_path, deliver
):
    job = EventFeed(spark, f"{tmp_path}/job")
    reloaded_message = message(1, txn_qty="2", **{LOAD_TIME: utc(2025, 9, 1)})
    deliver(job, reloaded_message, message(2, status="NEW"))
    assert collect_sorted_tuples(
        deliver(job, message(1), message(3, txn_rule_code="99")), "txn_qty"
    ) == [(2,)]
    assert collect_sorted_tuples(job.rejected(), "id", "reason") == [
        (2, "wrong_status"),
        (3, "other_rule"),
    ]


def test_latest_message_status_determines_whether_id_is_stuck(spark, tmp_path, deliver):
    job = StuckMessages(spark, f"{tmp_path}/job")
    later_load = {LOAD_TIME: utc(2025, 9, 1)}
    assert collect_sorted_tuples(
        deliver(job, message(1, status="NEW"), message(2)), "id"
    ) == [(1,)]
    stuck_df = deliver(
        job, message(1, **later_load), message(2, status="ERROR", **later_load)
    )
    assert collect_sorted_tuples(stuck_df, "id", "ever_accepted") == [(2, True)]


def test_feed_reads_files_regardless_of_modification_time(spark, tmp_path):
    job = StuckMessages(spark, f"{tmp_path}/job")
    for id in range(2):
        file = tmp_path / "feed" / f"{id}.parquet"
        write_table(file, "txn_messages", [message(id, status="NEW")])
        os.utime(file, (0, utc(2020 - 10 * id, 1, 1).timestamp()))
        job.catch_up(read_feed(spark, str(file.parent)))
    assert collect_sorted_tuples(job.result(), "id") == [(0,), (1,)]


@pytest.mark.parametrize(("files", "partitions"), [(1, []), (3, []), (1, ["status"])])
def test_replay_uses_bounded_batches_and_restarts_for_any_file_layout(
    spark, tmp_path, files, partitions
):
    statuses = [(id, ["NEW", "ERROR"][id % 2]) for id in range(60)]
    unpartitioned_source = write_tables(
        tmp_path / "flat", txn_messages=[message(n, status=s) for n, s in statuses]
    )
    messages_df = read_messages(spark, unpartitioned_source).repartition(files)
    messages_df.write.parquet(
        f"{tmp_path}/txn_messages.parquet", partitionBy=partitions
    )
    counts_after_catch_up = []

    class StuckMessagesSpy(StuckMessages):
        def catch_up(self, feed):
            super().catch_up(feed)
            counts_after_catch_up.append(self.result().count())

    stuck_df = replay(
        StuckMessagesSpy(spark, f"{tmp_path}/job"), str(tmp_path), batch_bytes=1
    )
    assert collect_sorted_tuples(stuck_df, "id", "status") == statuses
    assert (
        0
        < counts_after_catch_up[0]
        < counts_after_catch_up[1]
        < counts_after_catch_up[2]
    )
    batch_count = VersionedTable(spark, f"{tmp_path}/job/open_ids").current().number
    assert batch_count == 3 * files * 2 ** len(partitions)


def test_receipt_matches_shipment_regardless_of_arrival_order(spark, tmp_path, deliver):
    job = TransitMatching(spark, f"{tmp_path}/job")

    def create_leg(id, rule_code, **offset):
        return message(
            id,
            txn_rule_code=rule_code,
            adv_shipping_notice_num="N",
            **version_time_after_noon(**offset),
        )

    assert deliver(
        job, create_leg(1, "74", days=14), create_leg(2, "74", days=14, microseconds=1)
    ).isEmpty()
    assert collect_sorted_tuples(deliver(job, create_leg(3, "64")), "receipts") == [
        (1,)
    ]
    assert collect_sorted_tuples(
        deliver(job, create_leg(4, "74")), "receipts", "first_received_at"
    ) == [(2, NOON)]


def test_transit_matching_reads_do_not_grow_with_history(spark, tmp_path, deliver):
    job = TransitMatching(spark, f"{tmp_path}/job")
    rows_read = []
    original_legs_around = job.legs_around

    def legs_around_spy(dated_df):
        rows_read.append(original_legs_around(dated_df).count())
        return original_legs_around(dated_df)

    def create_shipments(days):
        shipment_fields = {"txn_rule_code": "64", "adv_shipping_notice_num": "N"}
        return [
            message(day, **shipment_fields, **version_time_after_noon(days=day))
            for day in days
        ]

    job.legs_around = legs_around_spy
    for days in (range(0, 56, 7), [56], range(63, 560, 7), [560]):
        deliver(job, *create_shipments(days))
    assert rows_read[1] == rows_read[3] <= 4


def test_running_job_restarts_to_refresh_master_data(spark, tmp_path):
    write_table(
        tmp_path / "feed" / "0.parquet", "txn_messages", [message(1, status="NEW")]
    )
    triggers = [{"availableNow": True}, {"processingTime": "1 second"}]

    class RestartingJob(StuckMessages):
        restart_after = timedelta(0)

        def start(self, feed):
            return super().start(feed, **triggers.pop())

    job = RestartingJob(spark, f"{tmp_path}/job")
    job.run(read_feed(spark, f"{tmp_path}/feed"))
    assert not triggers and collect_sorted_tuples(job.result(), "id") == [(1,)]


def test_match_receipts_agrees_with_brute_force_range_join(scattered):
    rng, window_micros = Random(1), 10
    schema = "notice string, part_base string, id bigint, at bigint"
    shipments, receipts = (
        {
            (rng.choice("NNNM"), "B", rng.randrange(8), rng.randrange(-60, 60))
            for _ in row_range
        }
        for row_range in (range(200), range(90))
    )
    expected = []
    for notice, _, id, shipped_at in shipments:
        matches = [
            r
            for r in receipts
            if r[0] == notice and 0 <= r[3] - shipped_at <= window_micros
        ]
        first_received_at = min((r[3] for r in matches), default=None)
        expected.append(
            (notice, id, shipped_at, len({r[2] for r in matches}), first_received_at)
        )

    matched_df = match_receipts(
        *(create_df(scattered, schema, rows) for rows in (shipments, receipts)),
        window_micros,
    )
    actual_df = matched_df.selectExpr(
        "notice",
        "id",
        "unix_micros(shipped_at)",
        "receipts",
        "unix_micros(first_received_at)",
    )
    assert collect_sorted_tuples(actual_df) == sorted(expected)
