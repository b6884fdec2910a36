"""Column expressions shared by the jobs. All are native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Merchant category codes of the behavioural category groups.
DISTRESS_MCCS = (6010, 6011, 6051, 7321, 5933)  # cash advance, debt collection, pawn shops
GAMBLING_MCCS = (7995, 7801)  # betting and lotteries
WANTS_MCCS = (5812, 5814, 7996, 7832, 5813, 7011, 4722)  # dining, amusement, cinema, bars, hotels, travel

EPSILON = 1e-6
MICROS_PER_DAY = 86_400_000_000

# Accepted event times: a date, then a time if there is one, with seconds, fractions and UTC offset if given.
OFFSET_SUFFIX_REGEX = r"[+-][0-9]{2}:?[0-9]{2}$"
TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$"


def parse_money(text: Column | str, scale: int = 2) -> Column:
    """Delete every ``$`` and read the rest as a signed decimal rounded to cents.

    ``$-77.00`` is -77.00 and ``$12.345`` is 12.35 (half away from zero). Text
    that does not then parse (NULL, empty, ``n/a``, ``$1,200``) gives NULL.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.replace(c, F.lit("$"), F.lit("")).try_cast(f"decimal(18,{scale})")


def parse_event_time(text: Column | str) -> Column:
    """Parse event-time text to a UTC timestamp; NULL when it is no real time.

    Date and time are parted by a space or ``T``; seconds and their fractions may
    follow (digits after the sixth are cut off), and a date alone is its midnight. Text without an offset is a UTC
    time; text with an offset such as ``-05:00``, ``-0500`` or ``Z`` is converted to UTC.
    Impossible dates (``2017-02-30``) and other layouts give NULL, which
    callers use to quarantine the row.
    """
    c = F.col(text) if isinstance(text, str) else text
    full = (
        F.when(F.length(c) == 10, F.concat(c, F.lit(" 00:00:00")))
        .when(c.substr(17, 1) == ":", c)
        .otherwise(F.concat(c.substr(1, 16), F.lit(":00"), F.substring(c, 17, 6)))
    )
    zoned = F.when(has_utc_offset(c) | c.endswith("Z"), full).otherwise(F.concat(full, F.lit("Z")))
    return F.when(c.rlike(TIME_REGEX), zoned.try_cast("timestamp"))


def has_utc_offset(text: Column | str) -> Column:
    c = F.col(text) if isinstance(text, str) else text
    return c.rlike(OFFSET_SUFFIX_REGEX)


def whole_days(later: Column, earlier: Column) -> Column:
    """Completed 24-hour periods from ``earlier`` to ``later``, rounded down.

    23:00 to 01:00 the next day is 0, where ``datediff`` would say 1.
    """
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(MICROS_PER_DAY)).cast(
        "bigint"
    )


def utc_day(ts: Column) -> Column:
    """Day number since the epoch of a UTC timestamp."""
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("bigint")


def month_of(ts: Column) -> Column:
    """First day of the UTC calendar month (the session zone is UTC)."""
    return F.trunc(F.to_date(ts), "month")


def in_codes(mcc: Column, codes) -> Column:
    """Set membership that is false, not NULL, for a NULL code."""
    return F.coalesce(mcc.isin(list(codes)), F.lit(False))


def guarded_ratio(num: Column, den: Column) -> Column:
    """``num / den`` with a divisor of exactly 0 replaced by 1e-6."""
    return num / F.when(den == 0, F.lit(EPSILON)).otherwise(den)


def log_compress(x: Column) -> Column:
    """``ln(1 + x)``; values at or below -1 give 0 instead of NaN or -inf."""
    return F.when(x > -1, F.log1p(x)).otherwise(F.lit(0.0))


def category_group(mcc: Column) -> Column:
    return (
        F.when(in_codes(mcc, DISTRESS_MCCS), F.lit("distress"))
        .when(in_codes(mcc, GAMBLING_MCCS), F.lit("gambling"))
        .when(in_codes(mcc, WANTS_MCCS), F.lit("wants"))
        .otherwise(F.lit("other"))
    )
