"""Column-level building blocks.

Every function returns a ``Column`` built from Spark's built-in expressions, so it stays
inside whole-stage code generation; none of them needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sums add decimals, which is exact and thus independent of how rows were partitioned, so a
# rounding tie never depends on that either. Ten places keep readings apart from the noise of
# their binary form. Very small readings are added with more places, very large ones as doubles.
SUM_TYPE, SMALL_SUM_TYPE = "decimal(28,10)", "decimal(28,24)"
SUM_RANGE = (1e-3, 1e14)

# A leading calendar date; a bare time such as "12:30:00" would otherwise get today's date.
_LEADING_DATE = r"^\d{4}-\d{2}-\d{2}"
# A plain decimal or exponent number. Spark's own cast also accepts "1d", "NaN" and
# "Infinity", which are not numbers in the data.
_PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# Magnitude bound for export readings: larger values are corrupt and would poison sums.
MAX_READING = 1e22


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(text: Column | str) -> Column:
    """Text with an offset or ``Z`` becomes that UTC instant; text without one is UTC.

    Text that does not start with a valid ``yyyy-MM-dd`` date, or is otherwise
    unparseable (an impossible day, a twelve-hour clock with AM/PM), gives null.
    """
    t = _col(text)
    return F.when(t.rlike(_LEADING_DATE), F.try_to_timestamp(t))


def local_date(text: Column | str) -> Column:
    """The calendar day as written (offset ignored), where the whole text parses."""
    t = _col(text)
    return F.when(parse_timestamp(t).isNotNull(), F.substring(t, 1, 10).try_cast("date"))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar day of an instant (the session time zone is UTC)."""
    return F.to_date(_col(ts))


def sleep_night(ts: Column | str) -> Column:
    """The night a sleep interval belongs to: the UTC date of its start minus 12 hours."""
    return F.to_date(_col(ts) - F.expr("INTERVAL 12 HOURS"))


def duration_hours(start: Column | str, end: Column | str) -> Column:
    """Elapsed hours between two instants (null when either is null)."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(3.6e9)


def period_key(date: Column | str, granularity: str) -> Column:
    """Report period of a date.

    ``weekly`` gives ``YYYY-Www`` with the ISO week-numbering year (2021-01-03 is
    ``2020-W53``), ``monthly`` ``YYYY-MM``, ``yearly`` ``YYYY`` and ``daily`` the date.
    """
    d = _col(date)
    if granularity == "weekly":
        return F.when(
            d.isNotNull(), F.format_string("%d-W%02d", F.extract(F.lit("YEAROFWEEK"), d), F.weekofyear(d))
        )
    if granularity == "monthly":
        return F.date_format(d, "yyyy-MM")
    if granularity == "yearly":
        return F.when(d.isNotNull(), F.format_string("%04d", F.year(d)))
    if granularity in ("daily", "nightly"):
        return d.cast("string")
    raise ValueError(f"unknown granularity {granularity!r}; use daily, weekly, monthly or yearly")


def report_round(x: Column | str, places: int) -> Column:
    """Round to ``places`` decimals, half to even on ``x * 10**places`` (as a double)."""
    scale = float(10**places)
    return F.rint(_col(x).cast("double") * F.lit(scale)) / F.lit(scale)


def exact_sum(x: Column | str) -> Column:
    """Aggregate: order-independent sum of a numeric column; 0 over no values."""
    v = _col(x).cast("double")
    smallest, largest = SUM_RANGE
    small, large = F.abs(v) < smallest, F.abs(v) >= largest
    parts = [
        F.sum(F.when(~small & ~large, v).try_cast(SUM_TYPE)),
        F.sum(F.when(small, v).try_cast(SMALL_SUM_TYPE)),
        F.sum(F.when(large, v)),
    ]
    usual, tiny, huge = (F.coalesce(part.cast("double"), F.lit(0.0)) for part in parts)
    return usual + tiny + huge


def exact_avg(x: Column | str) -> Column:
    """Aggregate: order-independent mean of the non-null values; null over no values."""
    return F.try_divide(exact_sum(x), F.count(_col(x)))


def parse_number(text: Column | str, max_abs: float = MAX_READING) -> Column:
    """Number text to a double: plain decimal or exponent form, finite, below ``max_abs``.

    Anything else ('abc', '1d', 'NaN', 'inf', '1e30', '12,5', '') gives null.
    """
    t = _col(text)
    v = F.when(t.rlike(_PLAIN_NUMBER), t.try_cast("double"))
    return F.when(F.abs(v) < F.lit(max_abs), v)


def strip_identifier(text: Column | str, token: str, default: str | None = None) -> Column:
    """Remove every occurrence of ``token``; a null becomes ``default`` first."""
    t = _col(text)
    if default is not None:
        t = F.coalesce(t, F.lit(default))
    return F.replace(t, F.lit(token), F.lit(""))


def seq_struct(prefix: str = "seq_") -> Column:
    """Arrival order (batch, then entry, then position) as one orderable struct."""
    return F.struct(
        F.col(f"{prefix}batch").alias("batch"),
        F.col(f"{prefix}entry").alias("entry"),
        F.col(f"{prefix}pos").alias("pos"),
    )


# ---------------------------------------------------------------------------
# Loosely typed JSON values (Variant)
# ---------------------------------------------------------------------------


def json_text(v: Column) -> Column:
    """A JSON scalar as text (numbers in their JSON spelling); null for JSON null."""
    return F.try_variant_get(v, "$", "string")


# JSON spellings of falsy values: null, false, empty string, empty object or array, zero.
_FALSY_JSON = ["null", "false", '""', "{}", "[]"]
_ZERO_JSON = r"^-?0+(\.0*)?([eE][+-]?[0-9]+)?$"


def json_truthy(v: Column) -> Column:
    """Truthiness of a JSON value as the exporter's consumers test it.

    Missing, null, false, zero, the empty string and empty objects or arrays are falsy.
    Decided on the value's JSON text, which keeps the generated code small.
    """
    text = F.to_json(v)
    return F.coalesce(~(text.isin(_FALSY_JSON) | text.rlike(_ZERO_JSON)), F.lit(False))


def _finite_number(text: Column) -> Column:
    t = F.trim(text)
    v = F.when(t.rlike(_PLAIN_NUMBER), t.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)


def json_quantity(v: Column) -> Column:
    """A quantity: a number, a numeric string or an object's ``qty``, as a finite double."""
    return F.coalesce(
        _finite_number(F.try_variant_get(v, "$", "string")),
        _finite_number(F.try_variant_get(v, "$.qty", "string")),
    )
