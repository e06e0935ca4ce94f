import pytest

from plantledger.catalog import QUERIES
from plantledger.operators.joins import BROADCAST_LIMIT_SETTING
from plantledger.session import build_session
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        # The tests are too short for the JVM's optimizing compiler to pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scattered(spark):
    """Return a non-UTC, non-ANSI session that shuffles small tables as if they were large."""
    session = spark.newSession()
    settings = {
        BROADCAST_LIMIT_SETTING: "0",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.ansi.enabled": "false",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


@pytest.fixture
def run(spark, tmp_path):
    """Run a query against source tables containing only the given rows."""

    def run_query(query_name, *args, **tables):
        return QUERIES[query_name](
            spark, write_tables(tmp_path / "source", **tables), *args
        )

    return run_query
