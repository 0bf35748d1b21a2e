"""Default reporting dates, used when the caller does not supply any.

Jobs never read the system clock, so runs are reproducible. Scheduled runs pass their own values.
"""

from datetime import date, datetime

# Run timestamp (UTC), used to name CSV snapshots and fill missing creation timestamps.
RUN_TIME = datetime(2026, 6, 1, 13, 0, 0)

# Latest month with final figures, used as the budget period and for the forecast backtest.
SETTLED_MONTH_START = date(2026, 4, 1)

# Week covered by the operational checks, its cutoff, and the start of the lookback window.
CHECK_WEEK_START = date(2026, 4, 26)
CHECK_WEEK_END = date(2026, 5, 2)
CHECK_WEEK_CUTOFF = datetime(2026, 5, 3)
CHECK_RECENT_SINCE = date(2026, 4, 14)

# Timestamps of the recovery drill's first two runs.
RECOVERY_COMPLETED_AT = datetime(2026, 5, 22)
RECOVERY_INTERRUPTED_AT = datetime(2026, 5, 27)

# Merchant names from this date onward are held out to evaluate merchant recognition.
HOLDOUT_START_DATE = date(2026, 5, 1)
