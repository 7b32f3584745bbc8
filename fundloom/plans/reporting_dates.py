"""Dates of the current reporting cycle. Queries default to these, so results do not depend on the system clock."""

from datetime import date

YEAR_END = date(2025, 12, 31)
FISCAL_YEAR_START = date(2024, 4, 1)
FISCAL_YEAR_END = date(2025, 3, 31)
RUN_DATE = date(2026, 1, 31)

# Train/test split: models are trained on data before this date and evaluated on the rest.
HOLDOUT_START = date(2025, 7, 1)
