"""Set-valued column expressions.

An item set is an ``array<string>`` in canonical form: sorted ascending by code
point (Spark's binary string order equals code-point order for UTF-8), with no
duplicate, null or empty items.  Array equality is then set equality, so a set
can be a join or grouping key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Items are separated by exactly one ASCII space (U+0020); tabs and U+00A0 are
# part of an item.  ``split`` takes a regex, and a single space is literal.
ITEM_SEPARATOR = " "

_MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def item_set(line: str | Column) -> Column:
    """Parse a text line into its canonical item set.

    Splits on U+0020 only, drops empty tokens (leading, trailing and doubled
    spaces) and repeated tokens, and sorts.  A null or blank line gives an
    empty array, never null.
    """
    tokens = F.split(F.coalesce(_col(line), F.lit("")), ITEM_SEPARATOR)
    return F.array_sort(F.array_distinct(F.array_remove(tokens, "")))


def is_subset(small: str | Column, large: str | Column) -> Column:
    """True when every item of ``small`` is in ``large``.

    Written with ``array_except`` rather than a ``forall`` lambda: it needs no
    lambda variable, which keeps it safe inside join conditions.
    """
    return F.size(F.array_except(_col(small), _col(large))) == 0


def leave_one_out(items: str | Column, member: str | Column) -> Column:
    """The set without one of its members (members are distinct)."""
    return F.array_remove(_col(items), _col(member))


def set_key(items: str | Column) -> Column:
    """A set rendered as one string, items joined by single spaces.

    Items never contain U+0020, so the rendering is unambiguous.
    """
    return F.array_join(_col(items), ITEM_SEPARATOR)


def round_half_up_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` rounded half up to two decimals, exactly.

    Integer arithmetic: ``floor((200 f + g) / (2 g)) / 100``.  The floor is an
    exact long division (remainder subtracted first), so no double rounding can
    push a ratio just below a half-cent boundary over it.  Null when the
    denominator is zero or null.
    """
    f = _col(numerator).cast("long")
    g = _col(denominator).cast("long")
    a = F.lit(200) * f + g
    b = F.lit(2) * g
    quotient = ((a - F.pmod(a, b)) / b).cast("long")
    return F.when(g > 0, quotient / F.lit(100.0))


def exact_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """A ratio of at most one as an array that sorts and compares exactly.

    The array has the first 24 decimals, six to an element.  Two different
    fractions with denominators of up to 10^12 differ within these.
    """
    rest, whole = _col(numerator).cast("long"), _col(denominator).cast("long")
    digits = []
    for _ in range(4):
        scaled = rest * F.lit(1_000_000)
        digits.append(F.call_function("div", scaled, whole))
        rest = F.pmod(scaled, whole)
    return F.array(*digits)


def utc_day_start_micros(ts: str | Column) -> Column:
    """Microseconds since the epoch at the start of the timestamp's UTC day.

    Exact long arithmetic on ``unix_micros``, independent of the session
    time zone.
    """
    micros = F.unix_micros(_col(ts))
    return micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = (utc_day_start_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)
