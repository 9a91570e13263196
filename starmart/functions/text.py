"""Text helpers for log fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_user_id(user_id) -> Column:
    """Log ``userId`` text to an int: digits only, anything else (``''``, ``'n/a'``) is NULL."""
    c = _col(user_id)
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("int"))  # unlike $, \z takes no line break before it


def listener_id(user_id) -> Column:
    """``userId`` when someone is signed in, else NULL, for distinct-listener counts."""
    c = _col(user_id)
    return F.when(c != "", c)


def byte_length(c) -> Column:
    """Length in UTF-8 bytes, the unit text limits are checked in by default."""
    return F.octet_length(_col(c))


def state_code(location) -> Column:
    """Text after the last ``', '`` of a ``City, ST`` location, NULL when there is none."""
    c = _col(location)
    return F.when(F.instr(c, ", ") > 0, F.substring_index(c, ", ", -1))


def simple_lower(text) -> Column:
    """Lower case with one character for each, whatever stands beside it.

    Java's own mapping turns ``İ`` into two characters and a last ``Σ`` into ``ς``.
    """
    return F.lower(F.translate(_col(text), "İΣ", "iσ"))


# Operating-system families and the userAgent fragment that names each one,
# tested in this order, case-sensitively.
OS_FAMILIES = (
    ("iPhone", "iPhone"),
    ("Mac", "Macintosh"),
    ("Windows", "Windows"),
    ("Linux", "Linux"),
)


def os_family(user_agent) -> Column:
    c = _col(user_agent)
    expr = F.when(c.isNull(), F.lit("Unknown"))
    for family, fragment in OS_FAMILIES:
        expr = expr.when(F.instr(c, fragment) > 0, F.lit(family))
    return expr.otherwise(F.lit("Other"))
