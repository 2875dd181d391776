"""Business constants and thresholds, defined once.

Every job takes a :class:`Settings`; the defaults are the rules the retail
business runs on. Change a threshold by passing ``Settings(vip=...)`` rather
than editing code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from decimal import Decimal

# Sales channel codes as delivered by the source systems.
CHANNEL_ONLINE = "online"
CHANNEL_STORE = "store"
CHANNELS = (CHANNEL_ONLINE, CHANNEL_STORE)

# Display labels of channel codes on dashboards; unknown codes pass through.
CHANNEL_LABELS = {CHANNEL_ONLINE: "Online", CHANNEL_STORE: "Store"}

# Price bands of the catalog, from the most to the least expensive.
PREMIUM, MID, BASIC = "PREMIUM", "MID", "BASIC"

# Customer revenue segments, from the most to the least valuable.
VIP, TOP_TIER, REGULAR = "VIP", "TOP_TIER", "REGULAR"
SEGMENT_ORDER = (VIP, TOP_TIER, REGULAR)

# Market positions of our price against competitor quotes, in display order.
ABOVE_ALL, ABOVE_AVG, AT_AVG, BELOW_AVG, BELOW_ALL = (
    "ABOVE_ALL", "ABOVE_AVG", "AT_AVG", "BELOW_AVG", "BELOW_ALL")
POSITION_ORDER = (ABOVE_ALL, ABOVE_AVG, AT_AVG, BELOW_AVG, BELOW_ALL)

# Severities of data-quality rules, in display order.
ALERT, INFO, FIXED = "ALERT", "INFO", "FIXED"
SEVERITY_ORDER = (ALERT, INFO, FIXED)

# Weekday names indexed by Spark's dayofweek (1 = Sunday ... 7 = Saturday).
WEEKDAYS = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")

# Courtesy titles stripped from the start of a customer name (case-sensitive).
TITLES = ("Sr", "Sra", "Srta", "Dr", "Dra")

# Portuguese name particles written in lower case inside a name.
PARTICLES = ("Da", "De", "Do", "Das", "Dos", "E")

# Labels that replace missing product attributes in the marts.
UNREGISTERED_PRODUCT_NAME = "Unregistered product"
UNREGISTERED = "Unregistered"

# Status labels for pricing rows with and without suspect quotes.
CONFIRMED, SUSPECT = "Confirmed", "Suspect"


@dataclass(frozen=True)
class Settings:
    """Thresholds and parameters shared by the cleaning jobs, marts and checks."""

    premium_above: Decimal = Decimal("1000")
    mid_above: Decimal = Decimal("500")
    vip: Decimal = Decimal("22000")
    top_tier: Decimal = Decimal("17000")
    suspect_ratio: Decimal = Decimal("0.6")
    min_competitors: int = 4
    period_start: dt.date = dt.date(2025, 1, 1)
    period_end: dt.date = dt.date(2025, 12, 31)
    unregistered_rate_ceiling: float = 0.01
    brand_mismatch_rate_ceiling: float = 0.10
    lateness_hours: int = 48
    late_after_hours: int = 24
    environment: str = "dev"
    mart_partitions: int | None = None


DEFAULT = Settings()
