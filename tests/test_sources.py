"""Tests for schema validation, atomic publishing, staging expiry and scratch folders."""

from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from plantledger.session import default_settings
from plantledger.sources.published import VersionedTable
from plantledger.sources.schemas import SCHEMAS
from plantledger.sources.scratch import new_folder, scratch_folder, scratch_scope
from plantledger.sources.staging_area import StagingArea
from plantledger.sources.tables import SchemaMismatch, Sources
from tests.support import data_folder, create_df, collect_sorted_tuples, utc


def test_sample_tables_match_declared_schemas(spark):
    for name, schema in SCHEMAS.items():
        stored_df = spark.read.parquet(f"{data_folder('sf0.001')}/{name}.parquet")
        assert dict(stored_df.dtypes) == {
            f.name: f.dataType.simpleString() for f in schema
        }


def test_schema_mismatch_lists_all_missing_and_mistyped_columns(spark, tmp_path):
    create_df(
        spark, "cd_currency string, pc_us_ratio double", [("EUR", 1.1)]
    ).write.parquet(f"{tmp_path}/fx_rates.parquet")
    with pytest.raises(
        SchemaMismatch, match="dt_effective .* missing; pc_us_ratio .* double"
    ):
        Sources(spark, str(tmp_path))["fx_rates"]


def test_sources_drop_extra_columns_from_provided_dataframe(spark):
    schema = (
        "note string, iso_cntry_alpha_three_cd string, iso_cntry_alpha_two_cd string"
    )
    sources = Sources(spark, iso_country=create_df(spark, schema, [("x", "DEU", "DE")]))
    assert collect_sorted_tuples(sources["iso_country"]) == [("DE", "DEU")]
    with pytest.raises(KeyError):
        sources["fx_rates"]


def test_reads_non_parquet_table_from_catalog(spark):
    spark.sql("CREATE DATABASE plant")
    countries_df = Sources(spark, data_folder("sf0.001"))["iso_country"]
    countries_df.write.saveAsTable("plant.iso_country", format="orc")
    assert collect_sorted_tuples(
        Sources.in_catalog(spark, "plant")["iso_country"]
    ) == collect_sorted_tuples(countries_df)


def test_publish_is_atomic_and_reads_are_snapshot_isolated(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    snapshot_df = table.read(table.publish(spark.range(2)))

    with pytest.raises(PySparkException):
        table.publish(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('lost')) AS id")
        )
    assert collect_sorted_tuples(table.read()) == [(0,), (1,)]

    table.publish(spark.range(5, 6))
    assert collect_sorted_tuples(table.read()) == [(5,)]
    assert collect_sorted_tuples(snapshot_df) == [(0,), (1,)]


def test_finds_latest_version_after_each_commit(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    version = None
    for _ in range(18):
        assert table.latest() == version
        version = table.commit(version, [], SCHEMAS["iso_country"])


def test_commit_on_stale_version_fails(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    stale_version = table.publish(spark.range(1))
    table.publish(spark.range(2))
    with pytest.raises(FileExistsError):
        table.commit(stale_version, [table.write(spark.range(3))], stale_version.schema)
    assert table.read().count() == 2


def test_as_sql_reads_only_selected_folders(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/with space")
    folders = [table.write(spark.range(i, i + 1)) for i in range(3)]
    assert collect_sorted_tuples(
        spark.sql(f"SELECT * FROM {table.as_sql(folders[1:])}")
    ) == [(1,), (2,)]


def test_superseded_lists_committed_folders_unreferenced_by_retained_versions(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path))
    first = table.publish(spark.range(1))
    second = table.publish(spark.range(2))
    table.commit(second, [*second.paths, table.write(spark.range(3))], second.schema)
    table.write(spark.range(4))
    assert table.superseded(keep_versions=1) == [f"{tmp_path}/data/{first.paths[0]}"]
    assert table.superseded(keep_versions=3) == []


def test_staging_area_removes_only_its_own_expired_tables(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not a table")
    StagingArea(spark, str(tmp_path)).write(
        spark.range(1), "sites", "0", utc(2025, 1, 1)
    )
    area = StagingArea(spark, str(tmp_path))
    area.write(spark.range(1), "sites", "1", utc(2025, 1, 2))
    area.write(spark.range(1), "sites", "2", utc(2025, 1, 2, 0, 0, 1))
    with pytest.raises(FileExistsError):
        area.write(spark.range(1), "sites", "2", utc(2025, 1, 3))

    area.remove_expired(utc(2025, 1, 2))
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "notes.txt",
        "sites_0",
        "sites_2",
    ]
    assert [table.run_suffix for table in area.expired(utc(2025, 1, 2))] == ["0"]


def test_scratch_folder_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    unscoped_folder = scratch_folder(spark)
    with scratch_scope():
        scoped_folder = scratch_folder(spark)
        assert Path(scoped_folder.path).parent == Path(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert unscoped_folder.exists() and not scoped_folder.exists()


def test_new_folder_requires_shared_storage_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "file:/own"}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_folder(session, "load")
    session.conf["spark.sql.warehouse.dir"] = "hdfs:/shared"
    assert new_folder(session, "load").startswith("hdfs:/shared/")


def test_default_settings_remain_until_last_overlapping_job_exits(spark):
    config_key = "spark.sql.pivotMaxValues"
    with ExitStack() as first_job, ExitStack() as second_job:
        first_job.enter_context(default_settings(spark, {config_key: "7"}))
        second_job.enter_context(default_settings(spark, {config_key: "7"}))
        first_job.close()
        assert spark.conf.get(config_key) == "7"
    assert spark.conf.get(config_key, None) is None


def test_default_settings_respect_session_config_and_are_unset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.pivotMaxValues"
    with default_settings(spark, {configured_key: "1", unset_key: "7"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "7")
    assert spark.conf.get(unset_key, None) is None
