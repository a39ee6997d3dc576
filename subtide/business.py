"""Business constants and reporting calendar shared by all jobs."""

from datetime import date
from typing import NamedTuple

# Plan tiers from lowest to highest, with the monthly list price per seat in USD.
SEAT_PRICES = {"Basic": 25.0, "Pro": 50.0, "Enterprise": 100.0}
TIERS = tuple(SEAT_PRICES)

# Documented values of the CRM's categorical columns. Real dumps also contain other values.
CHURN_REASONS = ("budget", "competitor", "features", "support", "unknown", "pricing")
PRIORITIES = ("low", "normal", "high", "critical")
BILLING_FREQUENCIES = ("monthly", "annual")

# Support risk thresholds: a score at or below LOW_SATISFACTION is low, and HIGH_TICKET_VOLUME tickets
# within TICKET_VOLUME_DAYS days count as high volume.
LOW_SATISFACTION = 3
HIGH_TICKET_VOLUME = 5
TICKET_VOLUME_DAYS = 90


class Period(NamedTuple):
    """Month range for calendar-based reports. The day of month is ignored; ``end`` defaults to the as-of date."""

    start: date
    end: date | None = None


# Default reporting period and as-of date, which callers can override.
# Jobs never read the wall clock, so runs are reproducible.
DEFAULT_PERIOD = Period(date(2023, 1, 1), date(2024, 12, 31))
DEFAULT_AS_OF = date(2024, 9, 30)
