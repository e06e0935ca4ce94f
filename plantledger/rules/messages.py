"""Filter and deduplicate messages.

The feed delivers a transaction many times: as exact duplicates, as reloads, with different part
formatting, under a new id and as new versions. An *event* is a single business occurrence,
regardless of id. A *transaction* is identified by its id; its latest event goes to the ledger.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, struct, when

from plantledger.functions.columns import all_of
from plantledger.functions.text import cleaned, trimmed
from plantledger.operators.ranking import max_row_per_key
from plantledger.rules.codes import ACCEPTED_RULES, rule_code, rule_is
from plantledger.sources.schemas import LOAD_TIME, PART_FIELDS, VERSION_TIME

REJECTION_REASONS = ("wrong_status", "no_business_date", "other_rule")

# Sort keys for deduplicating event deliveries and transaction versions; the maximum is kept.
DELIVERY_ORDER = (LOAD_TIME, "id")
VERSION_ORDER = (VERSION_TIME, LOAD_TIME)

# The message columns from which an event's key is derived.
EVENT_COLUMNS = ("object_storage_id", VERSION_TIME, *PART_FIELDS, "txn_rule_code")


def _acceptance_conditions() -> dict[str, Column]:
    """Return the conditions a message must satisfy, keyed by rejection reason."""
    conditions = (
        trimmed("status") == "PROCESSED",
        isnotnull("source_business_date"),
        rule_is(*ACCEPTED_RULES),
    )
    return dict(zip(REJECTION_REASONS, conditions, strict=True))


def rejection_reason() -> Column:
    """Return the first applicable rejection reason, or null if the message is accepted."""
    return coalesce(
        *(
            when(condition, None).otherwise(reason)
            for reason, condition in _acceptance_conditions().items()
        )
    )


def is_accepted() -> Column:
    """Return whether the message is accepted; never null."""
    return isnull(rejection_reason())


def filter_accepted(messages: DataFrame) -> DataFrame:
    """Keep processed messages that have a business date and an accepted rule code."""
    return messages.filter(all_of(_acceptance_conditions().values()))


def event_key() -> dict[str, Column]:
    """Return the expressions that identify an event, keyed by column name."""
    return {
        "object_storage_id": trimmed("object_storage_id"),
        VERSION_TIME: col(VERSION_TIME),
        **{field: cleaned(field) for field in PART_FIELDS},
        "rule": rule_code(),
    }


def _latest_deliveries(
    messages: DataFrame, key_columns: dict[str, Column]
) -> DataFrame:
    # Lead with the timestamp: sorting is fastest when the first key's 8-byte prefix differs,
    # and the file names all share a prefix.
    reordered_keys = {VERSION_TIME: key_columns[VERSION_TIME]} | key_columns
    return max_row_per_key(messages, reordered_keys.values(), DELIVERY_ORDER)


def latest_loads(messages: DataFrame) -> DataFrame:
    """Drop duplicates and reloads. Compares raw part fields, so formatting variants are kept."""
    return _latest_deliveries(
        messages, event_key() | {field: col(field) for field in PART_FIELDS}
    )


def latest_events(messages: DataFrame) -> DataFrame:
    """Return the latest delivery of each event."""
    return _latest_deliveries(messages, event_key())


def latest_versions(messages: DataFrame) -> DataFrame:
    """Return the latest message for each id."""
    return max_row_per_key(messages, ["id"], VERSION_ORDER)


def current_transactions(messages: DataFrame) -> DataFrame:
    """Filter and deduplicate raw messages to one ledger candidate per id."""
    return latest_versions(latest_events(filter_accepted(messages)))


def event_deliveries(messages: DataFrame) -> DataFrame:
    """Return each accepted event's latest delivery with its delivery and distinct id counts."""
    key_columns = event_key()
    per_id_df = (
        filter_accepted(messages)
        .withColumns(key_columns)
        .groupBy(*key_columns, "id")
        .agg(
            count("*").alias("deliveries"),
            F.min(LOAD_TIME).alias("first_loaded_at"),
            F.max(LOAD_TIME).alias(LOAD_TIME),
        )
    )
    per_event_df = per_id_df.groupBy(*key_columns).agg(
        F.max(struct(*DELIVERY_ORDER)).alias("last"),
        F.sum("deliveries").alias("deliveries"),
        count("*").alias("distinct_ids"),
        F.min("first_loaded_at").alias("first_loaded_at"),
    )
    metric_columns = ["deliveries", "distinct_ids", "first_loaded_at"]
    return per_event_df.select(
        "last.id", VERSION_TIME, f"last.{LOAD_TIME}", *metric_columns
    )
