"""The run timestamp and cycle date of a daily job."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Cycle:
    """A daily run. The time is captured once, so a run that spans midnight stays in one cycle."""

    run_time: dt.datetime

    def __post_init__(self) -> None:
        if self.run_time.tzinfo is None:
            raise ValueError("run_time needs a time zone")

    @classmethod
    def now(cls) -> Cycle:
        """Return a cycle for the current UTC time, truncated to the second."""
        return cls(dt.datetime.now(dt.timezone.utc).replace(microsecond=0))

    @property
    def date(self) -> dt.date:
        """The date under which the run's failures are recorded."""
        return self.run_time.date()

    def shifted(self, days: int) -> Cycle:
        """Return a cycle offset by `days`, at the same time of day."""
        return Cycle(self.run_time + dt.timedelta(days=days))
