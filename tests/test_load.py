"""Test the output that load and repair jobs write to storage."""

from datetime import date, datetime, timedelta, timezone

import pytest
from plantledger.plans.config import RunConfig
from plantledger.plans.staging import STAGES, stage_run
from plantledger.sources.schemas import (
    CURRENT_STANDARD,
    PRICES,
    WRITE_TIME,
)
from plantledger.sources.staging_area import StagingArea
from plantledger.sources.tables import Sources
from tests.odd_tables import write_edge_case_tables
from tests.support import sort_rows, ledger_row, collect_sorted_tuples, utc

RUN_CONFIG = RunConfig(utc(2025, 10, 2, 2))
OLD_WRITE_TIME = ledger_row(0)[WRITE_TIME]


def test_run_config_uses_utc_for_suffix_and_dates():
    config = RunConfig(
        datetime(2025, 10, 2, 21, 30, tzinfo=timezone(timedelta(hours=-5)))
    )
    assert (config.suffix, config.is_full_reload) == ("20251003023000", True)
    assert config.staging_expires_at == utc(2025, 10, 3, 6, 30)
    with pytest.raises(ValueError):
        RunConfig(datetime(2025, 10, 2))


@pytest.fixture(scope="module")
def odd(scattered, tmp_path_factory):
    return Sources(scattered, write_edge_case_tables(tmp_path_factory.mktemp("odd")))


def test_staging_tables_are_sorted_by_cluster_keys_within_and_across_files(
    odd, tmp_path
):
    for name, staged_df in stage_run(
        odd, StagingArea(odd.spark, str(tmp_path)), RUN_CONFIG
    ).items():
        position_cols = "_metadata.file_path", "_metadata.row_index"
        keys = [
            row[2:]
            for row in collect_sorted_tuples(
                staged_df, *position_cols, *STAGES[name].cluster_by
            )
        ]
        assert keys and keys == sort_rows(keys), name
