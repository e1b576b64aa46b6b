"""Column expressions shared by the jobs.  All are built-in Spark expressions, so they
stay inside whole-stage code generation; none is a Python UDF."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: ColumnOrName) -> Column:
    """Trim all leading and trailing white space (``trim`` only removes spaces)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def category_key(c: ColumnOrName) -> Column:
    """Normalised category: trimmed, lower-cased, with ' and ' read as ' & '."""
    return F.regexp_replace(F.lower(strip_ws(c)), " and ", " & ")


def month_start(c: ColumnOrName) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(col(c)), "month")


def month_ordinal(c: ColumnOrName) -> Column:
    """Months since year 0: ``year * 12 + month - 1``; differences are calendar months."""
    c = col(c)
    return F.year(c) * 12 + F.month(c) - 1


def ordinal_to_month(o: ColumnOrName) -> Column:
    """Inverse of :func:`month_ordinal`, as the first day of that month."""
    o = col(o)
    return F.make_date(F.floor(o / 12).cast("int"), (o % 12 + 1).cast("int"), F.lit(1))


def nan_to_null(c: ColumnOrName) -> Column:
    c = col(c)
    return F.when(~F.isnan(c), c)


# A decimal number after cleaning: optional sign, digits with an optional fraction.
_DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def clean_number(c: ColumnOrName) -> Column:
    """Parse a landed text figure.

    Trim, drop spaces, '$' and ',' (thousand separators); a trailing '%' divides by 100;
    anything that is then not a plain decimal number ('n/a', '-', 'tbd', '') is null.
    """
    s = F.regexp_replace(strip_ws(c), r"[\s$,]", "")
    pct = s.endswith("%")
    body = F.regexp_replace(s, "%$", "")
    num = F.when(body.rlike(_DECIMAL_RE), body.try_cast("double"))
    return F.when(pct, num / 100).otherwise(num)


def quarter_start(c: ColumnOrName) -> Column:
    """First day of a quarter given as text like '2018 Q1' or '2018q1' (case and white
    space ignored); null when the text is not such a label."""
    s = F.upper(F.regexp_replace(col(c), r"\s+", ""))
    m = s.rlike(r"^[0-9]{4}Q[1-4]$")
    year = F.substring(s, 1, 4).cast("int")
    q = F.substring(s, 6, 1).cast("int")
    return F.when(m, F.make_date(year, (q - 1) * 3 + 1, F.lit(1)))


def keyed_uniform(seed: int, tag: str, *keys: ColumnOrName) -> Column:
    """A uniform draw in (0, 1) that depends only on (seed, tag, keys).

    It is a hash of the row's key, not a random generator, so the same seed gives the same
    value for a row at any partitioning, executor count or retry.  Use a new ``tag`` for
    every independent draw.
    """
    h = F.xxhash64(F.lit(int(seed)), F.lit(tag), *[col(k) for k in keys])
    return (F.shiftrightunsigned(h, 11).cast("double") + 0.5) / float(2**53)


def clock_micros(c: ColumnOrName) -> Column:
    """Microseconds since the epoch as a double (exact below 2^53), read from the clock
    without a time zone."""
    at = col(c).cast("timestamp_ntz")
    seconds = F.datediff(F.to_date(at), F.lit("1970-01-01")) * 86400 + F.hour(at) * 3600 + F.minute(at) * 60
    return seconds.cast("double") * 1e6 + F.extract(F.lit("SECOND"), at).cast("double") * 1e6


def poisson(u: ColumnOrName, mean: float) -> Column:
    """A Poisson number of the given ``mean`` (up to a few hundred), from a uniform draw
    ``u`` in (0, 1): how many steps of the distribution lie below it."""
    chance = below = math.exp(-mean)
    steps = []
    while len(steps) < mean or chance > 1e-17:
        steps.append(below)
        chance *= mean / len(steps)
        below += chance
    return sum(((col(u) > F.lit(step)).cast("int") for step in steps), F.lit(0))


def geometric(u: ColumnOrName, p: float) -> Column:
    """The number of the first success in trials of chance ``p``, from a uniform draw ``u``
    in (0, 1)."""
    return (F.floor(F.log(col(u)) / math.log1p(-p)) + 1).cast("int") if p < 1 else F.lit(1)


def money_text(c: ColumnOrName, symbol: str = "€") -> Column:
    """Amount rounded to 2 places with thousands separators, e.g. '€1,093.03'."""
    return F.concat(F.lit(symbol), F.format_number(F.round(col(c), 2), 2))


def safe_ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den``, null when either is null or the divisor is 0."""
    return F.try_divide(col(num), F.when(col(den) != 0, col(den)))


def pct_change(cur: ColumnOrName, base: ColumnOrName) -> Column:
    """``100 * (cur / base - 1)``; null on a null value or a zero base."""
    return 100 * (safe_ratio(cur, base) - 1)


def split_list(c: ColumnOrName, sep: str = ",") -> Column:
    """Split a delimited text list; trim every piece and drop blank ones."""
    pieces = F.split(col(c), sep)
    trimmed = F.transform(pieces, lambda x: strip_ws(x))
    return F.filter(trimmed, lambda x: x != "")


def with_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a single-row table (a global aggregate such as bounds or
    totals) to every row of ``df``.  The one row is broadcast; no data is shuffled."""
    return df.crossJoin(F.broadcast(one_row))
