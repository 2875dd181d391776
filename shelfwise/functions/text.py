"""Text clean-up for names and codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import PARTICLES, TITLES


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_prefix_pattern(titles: Sequence[str] = TITLES, leading: str = r"\s*",
                         trailing: str = r"\s*") -> str:
    """Regex for one leading courtesy title: ``leading``, a title, a dot, ``trailing``."""
    return "^" + leading + "(?:" + "|".join(titles) + r")\." + trailing


def titled_name(c: Column | str, titles: Sequence[str] = TITLES) -> Column:
    """True when a registered name starts with optional spaces, a title and a dot."""
    return _col(c).rlike(title_prefix_pattern(titles, leading=" *", trailing=""))


def clean_person_name(c: Column | str, titles: Sequence[str] = TITLES,
                      particles: Sequence[str] = PARTICLES) -> Column:
    """Portuguese-style display name.

    Drops one leading title (case-sensitive, with its dot and the white space
    around it), trims spaces, capitalises each space-separated word and writes
    the particles (da, de, ...) in lower case when they stand between spaces.
    NULL stays NULL.
    """
    name = F.regexp_replace(_col(c), title_prefix_pattern(titles), "")
    name = F.initcap(F.trim(name))
    for particle in particles:
        name = F.regexp_replace(name, "(?<= )" + particle + "(?= )", particle.lower())
    return name


def trim_spaces(c: Column | str) -> Column:
    """Leading and trailing spaces removed; inner spaces kept."""
    return F.trim(_col(c))


def normalize_code(c: Column | str) -> Column:
    """A code trimmed and upper-cased, as lookups are keyed."""
    return F.upper(F.trim(_col(c)))
