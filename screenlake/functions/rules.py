"""Column rules shared by every layer.

Each function returns a native Column expression, so the rules run inside
whole-stage code generation and never leave the JVM.  Conversions are spelled
out with ``try_cast`` and explicit patterns, which gives the same answer
whether or not the session runs in ANSI mode: malformed text becomes NULL
instead of raising.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from screenlake.sources.feeds import CANCERS

ColumnOrName = Column | str

# Integer text: optional sign, digits, optionally '.' and more digits (truncated).
INT_PATTERN = r"^([+-]?[0-9]+)([.][0-9]*)?$"
# Finite decimal text: sign, digits with an optional fraction (or a bare
# fraction such as '.05'), and an optional exponent.
NUM_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# Text of digits and dots that is too short for an infinite value.
PLAIN_NUM_PATTERN = r"^[0-9.]{1,300}$"
# A day-first birth date with two-digit day and month and a four-digit year.
BIRTH_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
BIRTH_DATE_FORMAT = "dd/MM/yyyy"

# Flag text that counts as "present" (compared trimmed and lower-cased).
TRUE_WORDS = ["t", "true", "y", "yes", "1"]
# Flag text that is a readable "absent" value.
FALSE_WORDS = ["f", "false", "n", "no", "0"]

# Age bands: upper bounds (exclusive) and labels; the dash is U+2013.
AGE_BANDS = [(20, "<20"), (40, "20–40"), (60, "40–60"), (80, "60–80")]
AGE_BAND_TOP = "80+"

# Income bands on whole dollars: upper bounds (exclusive) and labels.
INCOME_BANDS = [(30000, "Low"), (70000, "Middle"), (120000, "Upper-Middle")]
INCOME_BAND_TOP = "High"

# Detection stages in ordinal order.
STAGES = ["I", "II", "III", "IV"]

DEFAULT_AS_OF = dt.date(2025, 6, 1)
DEFAULT_ENV = "Prod"


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int(c: ColumnOrName) -> Column:
    """Integer value of text such as ' 12', '12.7' or '-3'; NULL otherwise.

    Fractions are truncated toward zero, and values outside the INT range
    give NULL.
    """
    digits = F.regexp_extract(F.trim(_c(c)), INT_PATTERN, 1)
    return digits.try_cast("int")


def to_num(c: ColumnOrName) -> Column:
    """Finite double value of decimal text; NULL for 'n/a', 'NaN', '' or NULL.

    Plain text such as '0.25' is read once; only other text goes through the full pattern.
    """
    plain, text = _c(c), F.trim(_c(c))
    value = F.when(text.rlike(NUM_PATTERN), text.try_cast("double"))
    finite = F.when(F.abs(value) != F.lit(float("inf")), value)
    return F.when(plain.rlike(PLAIN_NUM_PATTERN), plain.try_cast("double")).otherwise(finite)


def parse_birth_date(c: ColumnOrName, fmt: str = BIRTH_DATE_FORMAT) -> Column:
    """Date from exact 'dd/MM/yyyy' text; impossible dates and other shapes give NULL."""
    text = _c(c)
    return F.when(text.rlike(BIRTH_DATE_PATTERN), F.try_to_date(text, fmt))


def parse_detection_date(c: ColumnOrName) -> Column:
    """Date from ISO-style text as the SQL cast reads it; day-first text gives NULL."""
    return _c(c).try_cast("date")


def age_years(dob: ColumnOrName, as_of: dt.date | Column) -> Column:
    """Whole years of 365 days from ``dob`` to ``as_of``, truncated toward zero."""
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of)
    return (F.datediff(as_of_col, _c(dob)) / F.lit(365)).cast("int")


def band(value: Column, bands: list[tuple[int, str]], top: str) -> Column:
    """Label of the first band whose bound exceeds ``value``; ``top`` otherwise.

    NULL values fall through to ``top``, as the upstream rules do.
    """
    expr = None
    for bound, label in bands:
        expr = F.when(value < bound, label) if expr is None else expr.when(value < bound, label)
    return expr.otherwise(top)


def age_band(age: ColumnOrName) -> Column:
    return band(_c(age), AGE_BANDS, AGE_BAND_TOP)


def income_band(income_text: ColumnOrName) -> Column:
    """Income band from income text read as an integer; unreadable text is 'High'."""
    return band(to_int(income_text), INCOME_BANDS, INCOME_BAND_TOP)


def extract_suburb(address: ColumnOrName) -> Column:
    """Second-to-last ', '-separated piece of an address; NULL with fewer than two."""
    return F.try_element_at(F.split(_c(address), ", "), F.lit(-2))


def validate_phone(phone: ColumnOrName, min_digits: int = 8) -> Column:
    """The phone text unchanged when it holds at least ``min_digits`` digits, else NULL."""
    text = _c(phone)
    return F.when(F.length(F.regexp_replace(text, "[^0-9]", "")) >= min_digits, text)


def recode_language(language: ColumnOrName) -> Column:
    """Exactly 'Other' becomes 'English'; everything else is unchanged."""
    text = _c(language)
    return F.when(text == "Other", F.lit("English")).otherwise(text)


def insurance_class(insurance: ColumnOrName) -> Column:
    text = _c(insurance)
    return (
        F.when(text == "Private", F.lit("Private"))
        .when(text == "Public", F.lit("Government"))
        .otherwise(F.lit("Uninsured"))
    )


def flag_to_int(flag: ColumnOrName) -> Column:
    """1 when the flag text reads as true (trimmed, any case), else 0."""
    return F.when(F.lower(F.trim(_c(flag))).isin(TRUE_WORDS), 1).otherwise(0).cast("int")


def flag_readable(flag: ColumnOrName) -> Column:
    """True when the flag text is a readable yes/no value."""
    return F.lower(F.trim(_c(flag))).isin(TRUE_WORDS + FALSE_WORDS)


def sum_columns(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, cols)


def stage_ordinal(stage: ColumnOrName) -> Column:
    """1 to 4 for exactly 'I' to 'IV'; NULL for anything else."""
    text = _c(stage)
    expr = None
    for i, s in enumerate(STAGES, start=1):
        expr = F.when(text == s, F.lit(i)) if expr is None else expr.when(text == s, F.lit(i))
    return expr


def detection_type(method: ColumnOrName) -> Column:
    """'Proactive' for screening or routine methods, 'Reactive' for symptoms, else 'Other'.

    Matching is case-sensitive and the first match wins.
    """
    text = _c(method)
    return (
        F.when(text.contains("screen"), F.lit("Proactive"))
        .when(text.contains("routine"), F.lit("Proactive"))
        .when(text.contains("symptom"), F.lit("Reactive"))
        .otherwise(F.lit("Other"))
    )


def scale_probability(text: ColumnOrName, factor: int = 10) -> Column:
    """Likelihood text read as a number and multiplied by ``factor``, with no clamp."""
    return to_num(text) * F.lit(float(factor))


def round_float(value: ColumnOrName, digits: int = 2) -> Column:
    """Narrow a double to FLOAT, then round half-up to ``digits`` places."""
    return F.round(_c(value).cast("float"), digits)


def row_mean(cols: list[ColumnOrName], digits: int = 2) -> Column:
    """Mean across a row, rounded; NULL when any value is NULL."""
    parts = [_c(c) for c in cols]
    return F.round(sum_columns(parts) / F.lit(float(len(parts))), digits)


def row_max(cols: list[ColumnOrName], digits: int = 2) -> Column:
    """Largest non-NULL value across a row, rounded; NULL when all are NULL."""
    return F.round(F.greatest(*[_c(c) for c in cols]), digits)


def probability_tier(
    cols: list[ColumnOrName] | None = None, *, contiguous: bool = False, null_label: str = "Critical"
) -> Column:
    """Likelihood tier from the largest value p (x100): 'Low', 'Moderate', 'High' or 'Critical'.

    By default p < 15 is 'Low', 15..39 'Moderate', 40..59 'High'; everything
    else, including values between the bands (39 < p < 40) and NULL, is
    'Critical'.  ``contiguous=True`` closes the gaps with cut points 15, 40
    and 60; ``null_label`` names the tier of a row with no likelihood.
    """
    cols = cols or CANCERS
    p = F.greatest(*[_c(c) * F.lit(100.0) for c in cols])
    return tier_of_percent(p, contiguous=contiguous, null_label=null_label)


def tier_of_percent(p: Column, *, contiguous: bool = False, null_label: str = "Critical") -> Column:
    """The likelihood tier of an already computed largest value x100 (see :func:`probability_tier`)."""
    if contiguous:
        tiers = F.when(p < 15, F.lit("Low")).when(p < 40, F.lit("Moderate")).when(p < 60, F.lit("High"))
    else:
        tiers = (
            F.when(p < 15, F.lit("Low"))
            .when(p.between(15, 39), F.lit("Moderate"))
            .when(p.between(40, 59), F.lit("High"))
        )
    return F.when(p.isNull(), F.lit(null_label)).otherwise(tiers.otherwise(F.lit("Critical")))


def score_tier(total: ColumnOrName, *, null_label: str = "Critical") -> Column:
    """Score tier of an integer total: <20 'Low', 20..49 'Moderate', 50..74 'High', else 'Critical'."""
    t = _c(total)
    return (
        F.when(t.isNull(), F.lit(null_label))
        .when(t < 20, F.lit("Low"))
        .when(t.between(20, 49), F.lit("Moderate"))
        .when(t.between(50, 74), F.lit("High"))
        .otherwise(F.lit("Critical"))
    )


def percent(numerator: ColumnOrName, denominator: ColumnOrName, digits: int = 2) -> Column:
    """100 x numerator / denominator, rounded half-up; NULL when the denominator is 0."""
    return F.round(F.try_divide(_c(numerator) * F.lit(100.0), _c(denominator)), digits)


def exact_mean(total: ColumnOrName, count: ColumnOrName, large: ColumnOrName, digits: int = 2) -> Column:
    """Mean from a DECIMAL sum, a sum of values too large for it, and a count; rounded once, half up.

    Summing as DECIMAL keeps the mean independent of row order and
    partitioning, so a value that sits exactly on a rounding tie always
    rounds the same way.
    """
    whole = F.coalesce(_c(total).cast("double"), F.lit(0.0)) + F.coalesce(_c(large), F.lit(0.0))
    return F.round(F.try_divide(whole, _c(count)), digits)


def as_decimal(value: ColumnOrName) -> Column:
    """Exact decimal form of a double through its shortest text, for order-free sums."""
    return _c(value).cast("string").try_cast("decimal(38,18)")


MILLIS_PER_DAY = 86_400_000


def utc_wall_clock(instant: ColumnOrName) -> Column:
    """TIMESTAMP_NTZ holding the UTC wall-clock time of an instant, whatever the session time zone.

    Counted in milliseconds from the epoch, so no zone rule
    (and no daylight-saving gap or overlap) is involved.
    """
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return epoch + F.unix_millis(_c(instant)) * F.lit(dt.timedelta(milliseconds=1))


def utc_epoch_millis(wall_clock: ColumnOrName) -> Column:
    """Milliseconds since the epoch of a TIMESTAMP_NTZ read as UTC wall-clock time."""
    ts = _c(wall_clock)
    day_ms = F.unix_date(F.to_date(ts)).cast("long") * F.lit(MILLIS_PER_DAY)
    clock = (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("long") * 1000
    seconds = (F.second(ts).cast("long") * 1000)
    fraction = (F.date_part(F.lit("SECOND"), ts) * 1000).cast("long") - seconds
    return day_ms + clock + seconds + fraction


def snapshot(as_of: dt.date | None = None, env: str = DEFAULT_ENV, *, env_name: str = "Current_Environment") -> list[Column]:
    """The snapshot stamp: run date and environment label."""
    return [
        F.lit(as_of or DEFAULT_AS_OF).alias("dataset_snapshot_date"),
        F.lit(env).alias(env_name),
    ]
