"""Run metadata: the user and IDs associated with a job run."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import UTC, date, datetime

# Name prefix of the service accounts used by scheduled runs.
SERVICE_USER_PREFIX = "TR_"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, the convention for all lake tables."""
    return datetime.now(UTC).replace(tzinfo=None)


def new_id() -> str:
    return str(uuid.uuid4())


@dataclass(frozen=True)
class Run:
    """Parameters of a single run, recorded in lineage columns and audit rows.

    Related runs, such as the layers of a chain and its restarts, share a `correlation_id`.
    `today` is the reference date for lookback windows.
    """

    run_id: str = field(default_factory=new_id)
    correlation_id: str = field(default_factory=new_id)
    job_id: str | None = None
    user_id: str | None = None
    entry_point: str | None = None
    manual_intervention_reason: str | None = None
    today: date = field(default_factory=lambda: utc_now().date())

    @property
    def load_type(self) -> str:
        return (
            "Pipeline"
            if (self.user_id or "").startswith(SERVICE_USER_PREFIX)
            else "Manual"
        )
