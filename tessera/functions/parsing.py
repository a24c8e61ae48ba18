"""Column expressions that parse and band the text fields of a sale.

Every helper returns a built-in Spark ``Column``: parsing runs inside the JVM
under whole-stage code generation, never in Python, and never raises on bad
input: text that does not parse becomes NULL whatever the session's ANSI
setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


# A sale month is four digits, a hyphen and a one- or two-digit month number,
# nothing else.
MONTH_PATTERN = r"^[0-9]{4}-[0-9]{1,2}\z"


def _month_shape(month: ColumnLike) -> Column:
    return _col(month).rlike(MONTH_PATTERN)


def month_number(month: ColumnLike) -> Column:
    """Month number 1..12 of a ``yyyy-M`` or ``yyyy-MM`` text, else NULL."""
    m = _col(month)
    num = F.substring(m, 6, 2).try_cast("int")
    return F.when(_month_shape(m) & num.between(1, 12), num).cast("int")


def month_year(month: ColumnLike) -> Column:
    """Four-digit year of a sale month, NULL when the month does not parse."""
    m = _col(month)
    return F.when(month_number(m).isNotNull(), F.substring(m, 1, 4).try_cast("int")).cast("int")


def quarter_of(month_num: ColumnLike) -> Column:
    """Quarter 1..4 of a month number."""
    return F.floor((_col(month_num) + 2) / 3).cast("int")


# Remaining lease text such as "61 years 04 months" (case-sensitive words).
LEASE_YEARS_PATTERN = r"(\d+)\s*years?"
LEASE_MONTHS_PATTERN = r"(\d+)\s*months?"
# Almost all texts look like this: their numbers stand in fixed places, which is much faster than a search.
USUAL_LEASE = r"^[0-9]{2} years( [0-9]{2} months?)?\z"


def lease_years(text: ColumnLike) -> Column:
    """Years in the first ``N year(s)`` of the text; 0 when absent or NULL.

    ``regexp_extract`` gives an empty string when nothing matches, which
    ``try_cast`` turns into NULL and the default into 0.
    """
    return F.coalesce(F.regexp_extract(_col(text), LEASE_YEARS_PATTERN, 1).try_cast("int"), F.lit(0)).cast("int")


def lease_months_part(text: ColumnLike) -> Column:
    """Months in the first ``N month(s)`` of the text; 0 when absent or NULL."""
    return F.coalesce(F.regexp_extract(_col(text), LEASE_MONTHS_PATTERN, 1).try_cast("int"), F.lit(0)).cast("int")


def remaining_lease_months(text: ColumnLike) -> Column:
    """Whole months of remaining lease, never NULL; 0 when the total is too large to hold."""
    t = _col(text)
    usual = F.substring(t, 1, 2).try_cast("int") * 12 + F.coalesce(F.substring(t, 10, 2).try_cast("int"), F.lit(0))
    months = lease_years(t).cast("long") * 12 + lease_months_part(t)
    return F.coalesce(F.when(t.rlike(USUAL_LEASE), usual).otherwise(months.try_cast("int")), F.lit(0))


def flat_age(transaction_year: ColumnLike, lease_commence_date: ColumnLike) -> Column:
    """Sale year minus lease start year, not clamped at zero; NULL when too large to hold."""
    return (_col(transaction_year).cast("long") - _col(lease_commence_date)).try_cast("int")


INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"
USUAL_STOREYS = r"^[0-9]{2} TO [0-9]{2}\z"


def _int_or_null(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_TEXT), F.trim(text).try_cast("int"))


def storey_avg(storey_range: ColumnLike) -> Column:
    """Mean of the bounds of a storey band such as ``10 TO 12``.

    The text is split at each ``" TO "``; the first two pieces must read as
    integers. Anything else (a bare number, lower-case ``to``) gives NULL.
    """
    s = _col(storey_range)
    usual = (F.substring(s, 1, 2).try_cast("double") + F.substring(s, 7, 2).try_cast("int")) / 2
    parts = F.split(s, " TO ", -1)
    lower = _int_or_null(F.get(parts, 0))
    upper = _int_or_null(F.get(parts, 1))
    return F.when(s.rlike(USUAL_STOREYS), usual).otherwise((lower.cast("double") + upper) / 2)


def price_per_sqm(price: ColumnLike, area: ColumnLike) -> Column:
    """Price divided by area; NULL when either is NULL or the area is 0."""
    a = _col(area)
    return F.when(a != 0, _col(price) / a).cast("double")


# Floor-area bands: lower bound inclusive; NULL areas fall into the last band.
AREA_BANDS = ["< 70 sqm", "70-79 sqm", "80-89 sqm", ">= 90 sqm"]


def area_group(area: ColumnLike) -> Column:
    a = _col(area)
    return (
        F.when(a < 70, AREA_BANDS[0])
        .when(a < 80, AREA_BANDS[1])
        .when(a < 90, AREA_BANDS[2])
        .otherwise(AREA_BANDS[3])
    )


# Floor groups of the town floor-mix report; every other text, NULL included,
# is a high floor.
LOW_FLOOR_RANGES = ["01 TO 03", "04 TO 06"]
MID_FLOOR_RANGES = ["07 TO 09", "10 TO 12"]


def floor_group(storey_range: ColumnLike) -> Column:
    s = _col(storey_range)
    return (
        F.when(s.isin(LOW_FLOOR_RANGES), "Low Floor")
        .when(s.isin(MID_FLOOR_RANGES), "Mid Floor")
        .otherwise("High Floor")
    )


# Storey bands of the storey-premium report; here 13 TO 15 is mid, NULL is in
# no band and any other text is high.
PREMIUM_LOW_RANGES = ["01 TO 03", "04 TO 06"]
PREMIUM_MID_RANGES = ["07 TO 09", "10 TO 12", "13 TO 15"]


def storey_band(storey_range: ColumnLike) -> Column:
    s = _col(storey_range)
    return (
        F.when(s.isin(PREMIUM_LOW_RANGES), "low")
        .when(s.isin(PREMIUM_MID_RANGES), "mid")
        .when(s.isNotNull(), "high")
    )


# Remaining-lease bands, labelled as the market reports print them.
LEASE_STATUS_LABELS = [
    "1. Rat moi (>= 90 nam)",
    "2. Trung binh (70 - 89 nam)",
    "3. Cu (50 - 69 nam)",
    "4. Rat cu (< 50 nam)",
]


def remaining_years_word(text: ColumnLike) -> Column:
    """The text before the first single space, read as an integer."""
    head = F.substring_index(_col(text), " ", 1)
    return F.when(head.rlike(r"^[+-]?\d+$"), head.try_cast("int"))


def lease_status(text: ColumnLike) -> Column:
    years = remaining_years_word(text)
    return (
        F.when(years >= 90, LEASE_STATUS_LABELS[0])
        .when(years >= 70, LEASE_STATUS_LABELS[1])
        .when(years >= 50, LEASE_STATUS_LABELS[2])
        .otherwise(LEASE_STATUS_LABELS[3])
    )


def utc_month_start(ts: ColumnLike) -> Column:
    """First day of the UTC calendar month of a timestamp, whatever the session zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.trunc(F.date_from_unix_date(days), "month")


def sale_month_start(month: ColumnLike) -> Column:
    """First day of a parsed sale month, NULL when the month does not parse."""
    return F.make_date(month_year(month), month_number(month), F.lit(1))
