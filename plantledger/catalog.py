"""Registry of the library's queries and streaming jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from plantledger.audits import queries as audits
from plantledger.models import queries as models
from plantledger.plans import queries as plans
from plantledger.reports import queries as reports
from plantledger.streaming import queries as streaming
from plantledger.streaming.feed import EventFeed, StuckMessages
from plantledger.streaming.job import StreamJob
from plantledger.streaming.ledger import LedgerStream
from plantledger.streaming.shop_floor import ProductionRuns, ScrapAlerts
from plantledger.streaming.totals import DailyWorkVariance, HourlyPlantCost
from plantledger.streaming.transit import TransitMatching

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (plans, audits, reports, models, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "ledger": LedgerStream,
    "events": EventFeed,
    "stuck-messages": StuckMessages,
    "hourly-cost": HourlyPlantCost,
    "work-variance": DailyWorkVariance,
    "scrap-alerts": ScrapAlerts,
    "production-runs": ProductionRuns,
    "transit": TransitMatching,
}
