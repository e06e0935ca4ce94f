"""Spark session configuration and a helper for running independent jobs concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_MAX_CONCURRENT_JOBS = 8
_REF_COUNT_PREFIX = "spark.plantledger.holders."
_settings_lock = Lock()

# Results do not depend on any of these; they only make the jobs faster or safer at scale.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Size estimates for narrow projections of very wide tables are far too low, so base
    # automatic broadcasts on AQE runtime statistics only.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    # Unlike the default INT96, this encoding has statistics that let scans skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # One load compiles more classes than the default cache holds, and each micro-batch needs them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a Python call site for each expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("plantledger")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def parquet_codec(spark: SparkSession) -> str:
    """Return the configured codec, defaulting to zstd, which compresses text better than Snappy."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def _is_unset(spark: SparkSession, key: str) -> bool:
    return spark.conf.get(key, None) is None


def _get_ref_count(spark: SparkSession, key: str) -> int:
    return int(spark.conf.get(_REF_COUNT_PREFIX + key, "0"))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session.

    Jobs may share the session, so settings are reference-counted and unset only when the last
    context using them exits.
    """
    with _settings_lock:
        acquired_keys = [
            key
            for key in settings
            if _get_ref_count(spark, key) or _is_unset(spark, key)
        ]
        for key in acquired_keys:
            spark.conf.set(_REF_COUNT_PREFIX + key, _get_ref_count(spark, key) + 1)
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _settings_lock:
            for key in acquired_keys:
                spark.conf.set(_REF_COUNT_PREFIX + key, _get_ref_count(spark, key) - 1)
                if not _get_ref_count(spark, key):
                    spark.conf.unset(_REF_COUNT_PREFIX + key)
                    spark.conf.unset(key)


def wide_row_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that raises the codegen field limit for wide rows.

    Use it for writes where full messages or ledger rows go through several joins or projections.
    Above 100 columns, Spark would otherwise disable whole-stage code generation and copy each row
    field by field at every step.
    """
    return default_settings(spark, {"spark.sql.codegen.maxFields": "250"})


def run_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark jobs concurrently, wait for all and return their results by name."""
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
    return {name: future.result() for name, future in futures.items()}
