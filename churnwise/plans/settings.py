"""Parameters of a warehouse run."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class RunSettings:
    """Dates and sizes of one run of the daily warehouse job.

    ``as_of`` is the business date being closed, ``run_at`` the time the
    loading job records as its watermark, and ``loaded_at`` the stamp on the
    refreshed user attributes. The rest are the loader's usual defaults.
    """

    as_of: dt.date = dt.date(2026, 1, 31)
    run_at: dt.datetime = dt.datetime(2026, 1, 31, 23, 0, 0)
    loaded_at: dt.datetime = dt.datetime(2026, 1, 31, 23, 0, 0)
    pipeline: str = "generate"
    lookback_days: int = 7
    days_back: int = 90
    sample_size: int = 5000
    seed: int = 42
