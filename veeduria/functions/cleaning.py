"""Column-level cleaning and parsing helpers.

Every helper maps a ``Column`` to a ``Column`` built only from Spark built-ins, so
normalisation stays inside whole-stage code generation. Bad input becomes NULL: the
session may run in ANSI mode, where a plain ``cast`` raises, so parsing goes through
``try_`` functions or is guarded by a shape check first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder values the exports use for "unknown supplier"; matched case-sensitively.
SUPPLIER_SENTINELS = ("No Definido", "No Adjudicado")
NOT_DEFINED = "No Definido"

# A plain decimal number: optional sign, digits with an optional fraction.
# Thousands separators, exponents and words are not numbers here.
PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
PLAIN_INTEGER = r"^[+-]?[0-9]+\z"

# Years that only occur as typing mistakes in delivery timestamps.
TYPO_YEARS = (18, 202, 218, 219, 221)
# Registry dates before this year are placeholders, not real dates.
FIRST_REAL_REGISTRY_YEAR = 1959


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text(c) -> Column:
    """Strip leading and trailing U+0020 spaces; tabs and inner spaces stay."""
    return F.trim(_col(c))


def name(c) -> Column:
    """Names used as join keys: stripped, then Unicode upper-case."""
    return F.upper(F.trim(_col(c)))


def raw(c) -> Column:
    """Value copied unchanged."""
    return _col(c)


def parse_decimal(c, precision: int = 30, scale: int = 3) -> Column:
    """Trimmed text to ``decimal(p,s)``, rounding half up; NULL unless a plain number
    or when the value overflows the type."""
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(f"decimal({precision},{scale})"))


def money(c) -> Column:
    return parse_decimal(c, 30, 3)


def grouped_money(c) -> Column:
    """Money written with thousands commas (``4,512,300``): commas go first."""
    return parse_decimal(F.replace(_col(c), F.lit(","), F.lit("")), 30, 3)


def parse_int(c) -> Column:
    """Trimmed text holding a plain integer, else NULL (``5.0`` is not an integer)."""
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_INTEGER), t.try_cast("int"))


def code(c) -> Column:
    """Canonical numeric code: number text to integer and back (``05``, ``5.0`` -> ``5``)."""
    t = F.trim(_col(c))
    as_int = F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("decimal(38,10)")).try_cast("int")
    return as_int.cast("string")


def iso_date(c) -> Column:
    """Date when the first ten characters are a valid ``yyyy-MM-dd``."""
    return F.try_to_date(F.substring(F.trim(_col(c)), 1, 10), "yyyy-MM-dd")


def month_first_date(c) -> Column:
    """ISO date, else ``M/d/yyyy`` with one- or two-digit fields, else NULL."""
    t = F.trim(_col(c))
    return F.coalesce(iso_date(t), F.try_to_date(t, "M/d/yyyy"))


def day_first_date(c) -> Column:
    """ISO date, else ``d/M/yyyy`` with one- or two-digit fields, else NULL."""
    t = F.trim(_col(c))
    return F.coalesce(iso_date(t), F.try_to_date(t, "d/M/yyyy"))


def compact_registry_date(c) -> Column:
    """``yyyyMMdd`` registry date; placeholder years before 1959 become NULL."""
    d = F.try_to_date(F.trim(_col(c)), "yyyyMMdd")
    return F.when(F.year(d) >= FIRST_REAL_REGISTRY_YEAR, d)


def wall_clock(c, *patterns: str) -> Column:
    """Zone-free timestamp (``timestamp_ntz``) from the first pattern that parses.

    ``try_to_timestamp`` decides whether a pattern fits; the value itself comes from
    ``to_timestamp_ntz`` so it never passes through the session time zone.
    """
    t = F.trim(_col(c))
    parsed = None
    for p in reversed(patterns):
        branch = F.when(F.try_to_timestamp(t, F.lit(p)).isNotNull(), F.to_timestamp_ntz(t, F.lit(p)))
        parsed = branch if parsed is None else F.coalesce(branch, parsed)
    return parsed


# Timestamp pattern families the exports use.
MONTH_FIRST_24H = "M/d/yyyy H:mm:ss"
MONTH_FIRST_12H = "M/d/yyyy h:mm:ss a"
DAY_FIRST_24H = "d/M/yyyy H:mm:ss"
ISO_T_OPTIONAL_FRACTION = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]"
ISO_SPACE_OPTIONAL_FRACTION = "yyyy-MM-dd HH:mm:ss[.SSSSSSS]"
SLASHED_YMD_24H = "yyyy/MM/dd HH:mm:ss"


def without_typo_years(ts) -> Column:
    """NULL for timestamps whose year is a known typing mistake."""
    ts = _col(ts)
    return F.when(~F.year(ts).isin(*TYPO_YEARS), ts)


def url_text(c, dtype) -> Column:
    """The process URL as text: a JSON object renders as ``{url}``, CSV text stays."""
    col = _col(c)
    if dtype.simpleString().startswith("struct"):
        return F.trim(col.cast("string"))
    return F.trim(col)


def scrub_tax_id(c) -> Column:
    """Delete ASCII letters, ``_ / . , * -``, tab, space and U+FFFD from a tax id;
    other characters (digits, a check digit) stay."""
    return F.regexp_replace(F.trim(_col(c)), "[A-Za-z_/.,*\\-\\t \\x{FFFD}]", "")


def differs(a, b) -> Column:
    """True unless both values are non-NULL and equal (NULL comparisons count as different)."""
    return F.coalesce(_col(a) != _col(b), F.lit(True))


def is_supplier_sentinel(c) -> Column:
    """True for a NULL supplier id or a placeholder id."""
    c = _col(c)
    return c.isNull() | c.isin(*SUPPLIER_SENTINELS)


def serial_from(c, start: int) -> Column:
    """The 8-digit serial shared by a process id and the contracts that execute it."""
    return F.substring(_col(c), start, 8)


def clamped_difference(a, b) -> Column:
    """``a - b`` floored at zero; NULL stays NULL."""
    d = _col(a) - _col(b)
    return F.when(d < 0, F.lit(0)).otherwise(d)


def event_time(date_col="event_date", time_col="event_time") -> Column:
    """Wall-clock event time from a date and an ``HHmmss`` text (exactly six digits,
    valid clock time); NULL otherwise."""
    d = _col(date_col)
    t = _col(time_col)
    ok = t.rlike(r"^[0-9]{4}[0-5][0-9]\z")
    return F.when(
        ok,
        F.try_make_timestamp_ntz(
            F.year(d), F.month(d), F.dayofmonth(d),
            F.substring(t, 1, 2).cast("int"), F.substring(t, 3, 2).cast("int"),
            F.substring(t, 5, 2).cast("int"),
        ),
    )
