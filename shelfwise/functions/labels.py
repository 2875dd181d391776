"""Business classifications and display labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import config as C


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_band(price: Column | str, settings: C.Settings = C.DEFAULT) -> Column:
    """PREMIUM strictly above 1000, MID strictly above 500, else BASIC, also for NULL."""
    p = _col(price)
    return (F.when(p > F.lit(settings.premium_above), C.PREMIUM)
            .when(p > F.lit(settings.mid_above), C.MID)
            .otherwise(C.BASIC))


def revenue_segment(revenue: Column | str, settings: C.Settings = C.DEFAULT) -> Column:
    """VIP from 22000, TOP_TIER from 17000, else REGULAR (both bounds inclusive)."""
    r = _col(revenue)
    return (F.when(r >= F.lit(settings.vip), C.VIP)
            .when(r >= F.lit(settings.top_tier), C.TOP_TIER)
            .otherwise(C.REGULAR))


def price_position(ours: Column | str, low: Column | str, mean: Column | str,
                   high: Column | str) -> Column:
    """Our price against the market; the first matching case wins."""
    o, lo, m, hi = _col(ours), _col(low), _col(mean), _col(high)
    return (F.when(o > hi, C.ABOVE_ALL)
            .when(o < lo, C.BELOW_ALL)
            .when(o > m, C.ABOVE_AVG)
            .when(o < m, C.BELOW_AVG)
            .otherwise(C.AT_AVG))


def display_label(code: Column | str, mapping: Mapping[str, str]) -> Column:
    """Maps codes to labels; an unknown code passes through unchanged."""
    c = _col(code)
    expr = None
    for key, label in mapping.items():
        expr = F.when(c == key, label) if expr is None else expr.when(c == key, label)
    return c if expr is None else expr.otherwise(c)


def order_index(c: Column | str, values: Sequence[str]) -> Column:
    """Position of a value in an explicit display order; unknown values sort last."""
    pos = F.array_position(F.array(*[F.lit(v) for v in values]), _col(c))
    return F.when(pos == 0, F.lit(len(values) + 1)).otherwise(pos)


def price_status(has_suspect: Column | str) -> Column:
    return F.when(_col(has_suspect), C.SUSPECT).otherwise(C.CONFIRMED)
