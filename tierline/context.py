"""Run context, load results, and the statuses, load types and layers recorded in the ledger."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from enum import StrEnum

STARTED = "STARTED"
SUCCESS = "SUCCESS"
FAILED = "FAILED"

SNAPSHOT = "SNAPSHOT"
INCREMENTAL = "INCREMENTAL"
SNAPSHOT_SERIES = "SNAPSHOT_SERIES"


class Layer(StrEnum):
    """Target layer of a load. Names are case-insensitive; an unknown name raises ``ValueError``."""

    BRONZE = "bronze"
    SILVER = "silver"
    GOLD = "gold"
    EXPORT = "export"

    @classmethod
    def _missing_(cls, value: object) -> Layer | None:
        return cls.__members__.get(str(value).upper())


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how all timestamps are stored."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class RunContext:
    """Audit metadata for a run.

    ``instant`` is captured once and used as the timestamp for every row in the run, so a closed
    version ends exactly where the next one starts, even after a task retry. ``clock`` supplies
    timestamps for ledger entries. If ``user`` is not set, rows record Spark's current user.
    """

    run_id: str
    environment: str = "dev"
    user: str | None = None
    triggered_by: str = "system"
    instant: datetime = field(default_factory=utc_now)
    clock: Callable[[], datetime] = utc_now

    def at(self, timestamp: datetime) -> RunContext:
        """Return a copy of this context with ``instant`` set to ``timestamp``."""
        return replace(self, instant=timestamp)


@dataclass(frozen=True)
class LoadResult:
    """Row counts and status of a load. ``active_rows`` is set by silver loads only."""

    records_read: int
    records_written: int
    status: str
    active_rows: int | None = None

    @classmethod
    def reconciled(cls, records_read: int, records_written: int) -> LoadResult:
        """Create a result that is successful only if the read and written row counts match."""
        return cls(
            records_read, records_written, verdict(records_read, records_written)
        )

    @property
    def succeeded(self) -> bool:
        return self.status == SUCCESS


def verdict(expected: int, actual: int) -> str:
    """Return ``SUCCESS`` if the row counts match, otherwise ``FAILED``."""
    return SUCCESS if expected == actual else FAILED
