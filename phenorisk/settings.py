"""Defaults shared by the entry points. Each can be overridden per call."""

from datetime import date

# The library never reads the system clock, so runs are reproducible. The CLI passes today's date instead.
RUN_DATE = date(2025, 7, 21)

# Earlier dates come from reset station clocks and mistyped years.
HISTORY_START = date(2005, 1, 1)

SEED = 42
