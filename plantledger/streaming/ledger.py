"""Streaming upserts from the message feed into the ledger."""

from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from plantledger.operators.layout import pack_columns, unpack_columns
from plantledger.plans.config import RunConfig
from plantledger.plans.ledger import Ledger
from plantledger.plans.rows import RowBuilder, stored_offers
from plantledger.plans.staging import MASTER_STAGES, stage_run
from plantledger.rules.fields import with_join_keys
from plantledger.rules.messages import filter_accepted, latest_versions
from plantledger.session import run_concurrently
from plantledger.sources.schemas import DELIVERY_KEY
from plantledger.sources.scratch import materialize, scratch_scope
from plantledger.sources.staging_area import StagingArea
from plantledger.sources.tables import Source, open_sources, read_ledger
from plantledger.streaming.job import StreamJob, cache_with_ttl
from plantledger.streaming.tables import BATCH_ID


class LedgerStream(StreamJob):
    """Enriches each batch and upserts it into ``<target>/ledger``, seeded from ``txn_ledger``.

    The latest version of each id is kept regardless of arrival order, with ties broken by latest
    load time. Each row stores its load time, so the job needs no state besides the ledger.
    The master data at ``source`` is restaged every ``refresh_interval``.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        source: Source,
        refresh_interval: timedelta = timedelta(hours=1),
    ):
        super().__init__(spark, target)
        self.ledger = Ledger(spark, f"{target}/ledger")
        self._source = source
        self._staging = StagingArea(spark, f"{target}/staging")
        self._builder = cache_with_ttl(self._stage_master_data, refresh_interval)

    def writers(self, feed: DataFrame) -> dict[str, DataStreamWriter]:
        return {"ledger": filter_accepted(feed).writeStream.foreachBatch(self.process)}

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Idempotently upsert one micro-batch of accepted messages."""
        version = self.ledger.table.latest()
        if version and version.properties.get(BATCH_ID, -1) >= batch_id:
            return
        with scratch_scope():
            jobs = {
                "messages": partial(self._receive, batch_df),
                "builder": self._builder,
            }
            keyed_messages, builder = run_concurrently(self.spark, jobs).values()
            self.ledger.upsert(
                stored_offers(keyed_messages),
                keyed_messages,
                builder,
                datetime.now(UTC),
                opening=None if version else read_ledger(self.spark, self._source),
                revise=True,
                properties={BATCH_ID: batch_id},
            )

    def result(self) -> DataFrame:
        return self.ledger.read_with_action(read_ledger(self.spark, self._source))

    @staticmethod
    def _receive(batch_df: DataFrame) -> DataFrame:
        """Deduplicate the batch to the latest message per id and add join keys."""
        return with_join_keys(
            materialize(
                unpack_columns(latest_versions(pack_columns(batch_df, DELIVERY_KEY)))
            )
        )

    def _stage_master_data(self) -> RowBuilder:
        sources = open_sources(self.spark, self._source)
        config = RunConfig(datetime.now(UTC))
        staged = stage_run(sources, self._staging, config, MASTER_STAGES)
        return RowBuilder(staged, sources["iso_country"])
