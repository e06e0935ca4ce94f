"""Per-run configuration for the ledger load."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from plantledger.rules.standards import BUDGET_CUTOVER


@dataclass(frozen=True)
class RunConfig:
    """Parameters for a single run. Runs never read the system clock, so they are reproducible.

    Attributes:
        run_time: Timestamp used in staging table names and stamped on the rows the run writes.
        loaded_since: Exclude messages loaded before this time. If earlier runs processed all of
            them, the resulting ledger is the same: each was either already submitted to the merge
            or permanently superseded by another message.
        loaded_before: Exclude messages loaded at or after this time.
        staging_lifetime: Time to live (TTL) of the staging tables, measured from ``run_time``.
        full_reload_on: A run on this UTC date rebuilds the ledger from the messages alone,
            including those before ``loaded_since``.
        budget_cutover: The date on which production budgets changed from tenths to hours.
        fail_on_unreadable: Fail before the merge if a strict column has an unparseable value.
    """

    run_time: datetime
    loaded_since: datetime | None = None
    loaded_before: datetime | None = None
    staging_lifetime: timedelta = timedelta(hours=4)
    full_reload_on: date | None = date(2025, 10, 3)
    budget_cutover: date = BUDGET_CUTOVER
    fail_on_unreadable: bool = False

    def __post_init__(self) -> None:
        for timestamp in (self.run_time, self.loaded_since, self.loaded_before):
            if timestamp and timestamp.utcoffset() is None:
                raise ValueError(f"{timestamp} needs a time zone")

    @property
    def suffix(self) -> str:
        return self.run_time.astimezone(UTC).strftime("%Y%m%d%H%M%S")

    @property
    def staging_expires_at(self) -> datetime:
        return self.run_time.astimezone(UTC) + self.staging_lifetime

    @property
    def is_full_reload(self) -> bool:
        return self.run_time.astimezone(UTC).date() == self.full_reload_on
