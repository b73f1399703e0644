"""Column rules used to clean the raw CRM and ERP feeds.

Every function takes and returns a ``Column`` built only from Spark built-in
functions, so each rule runs inside whole-stage code generation and can be
applied to a table of any size.  None of them depends on session settings
such as ANSI mode: invalid input that must abort a load raises through
``raise_error`` explicitly.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by trim_text: space, tab, CR, LF and no-break space.
WHITESPACE = " \t\r\n\u00a0"

# Marital status codes of the CRM customer feed.
MARITAL_STATUS = {"M": "Married", "S": "Single"}
# Gender codes of the CRM customer feed.
CRM_GENDER = {"M": "Male", "F": "Female"}
# Product line codes of the CRM product feed.
PRODUCT_LINE = {"M": "Mountain", "R": "Roads", "S": "Other Sales", "T": "Touring"}
# Gender spellings of the ERP demographics feed, by label.
ERP_GENDER = {"Female": ["F", "FEMALE"], "Male": ["M", "MALE"]}
# Country spellings folded to one name; anything else is kept as typed.
COUNTRY_SYNONYMS = {
    "United States": ["US", "USA", "UNITED STATES", "UNITED STATES OF AMERICA"],
    "Germany": ["DE"],
}
UNKNOWN = "n/a"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: Column | str) -> Column:
    """Strip leading and trailing white space; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def norm(c: Column | str) -> Column:
    """Trimmed and upper-cased text, the form every code lookup compares."""
    return F.upper(trim_text(c))


def decode_codes(c: Column | str, mapping: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Map the normalised code to its label; anything else, NULL included, gives ``default``."""
    key = norm(c)
    out = None
    for code, label in mapping.items():
        out = F.when(key == F.lit(code), F.lit(label)) if out is None else out.when(key == F.lit(code), F.lit(label))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)


def map_synonyms(c: Column | str, groups: Mapping[str, Iterable[str]], default: str = UNKNOWN) -> Column:
    """Map several spellings (compared normalised) to one label, else ``default``."""
    key = norm(c)
    out = None
    for label, spellings in groups.items():
        cond = key.isin(list(spellings))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)


def normalize_country(c: Column | str, groups: Mapping[str, Iterable[str]] = COUNTRY_SYNONYMS,
                      unknown: str = UNKNOWN) -> Column:
    """Fold known country spellings; blank or NULL gives ``unknown``; other text is kept trimmed."""
    t = trim_text(c)
    u = F.upper(t)
    out = None
    for label, spellings in groups.items():
        cond = u.isin(list(spellings))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    blank = t.isNull() | (t == F.lit(""))
    out = F.when(blank, F.lit(unknown)) if out is None else out.when(blank, F.lit(unknown))
    return out.otherwise(t)


def category_id(c: Column | str, width: int = 5) -> Column:
    """First ``width`` characters of a composite product key, '-' replaced by '_'."""
    return F.replace(F.substring(_col(c), 1, width), F.lit("-"), F.lit("_"))


def product_number(c: Column | str, width: int = 5) -> Column:
    """Composite product key after the category code and its separator; empty if shorter."""
    return F.substr(_col(c), F.lit(width + 2))


def split_composite_key(c: Column | str, width: int = 5) -> tuple[Column, Column]:
    """Split ``CA-SUB-NUMBER`` style keys into (category id, product number)."""
    return category_id(c, width), product_number(c, width)


def strip_prefix(c: Column | str, prefix: str) -> Column:
    """Remove one leading ``prefix`` (case-sensitive, no trimming)."""
    c = _col(c)
    return F.when(c.startswith(prefix), F.substr(c, F.lit(len(prefix) + 1))).otherwise(c)


def remove_separator(c: Column | str, sep: str = "-") -> Column:
    """Delete every occurrence of ``sep``."""
    return F.replace(_col(c), F.lit(sep), F.lit(""))


_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def cast_with_default(c: Column | str, default: int = 0, what: str = "value") -> Column:
    """Integer text to a 64-bit integer; NULL gives ``default``; other text fails the job."""
    c = _col(c)
    parsed = F.when(c.rlike(_INTEGER_TEXT), c.try_cast("long"))
    return (F.when(c.isNull(), F.lit(default).cast("long"))
            .when(parsed.isNotNull(), parsed)
            .otherwise(F.raise_error(F.concat(F.lit(f"invalid integer {what}: "), c)).cast("long")))


def _int_date(c: Column) -> Column:
    """Calendar date of an eight-digit ``yyyymmdd`` integer, NULL when it names no real day."""
    return F.try_to_date(c.cast("string"), "yyyyMMdd")


def parse_int_date(c: Column | str, on_invalid: str = "error") -> Column:
    """``yyyymmdd`` integer to a date.

    NULL when the value is NULL, not positive or not exactly eight digits.  An
    eight-digit value that is no calendar date fails the job, or gives NULL with
    ``on_invalid="null"``.
    """
    c = _col(c)
    eight = c.between(10000000, 99999999)
    parsed = _int_date(c)
    if on_invalid == "null":
        return F.when(eight, parsed)
    # coalesce evaluates the parse once; the error branch runs only for an impossible date.
    return F.when(eight, F.coalesce(parsed, F.raise_error(
        F.concat(F.lit("impossible yyyymmdd date: "), c.cast("string"))).cast("date")))


def int_date_defect(c: Column | str) -> Column:
    """Kind of defect of a ``yyyymmdd`` integer: null, not_positive, wrong_length, impossible; NULL when valid."""
    c = _col(c)
    return (F.when(c.isNull(), F.lit("null"))
            .when(c <= 0, F.lit("not_positive"))
            .when(~c.between(10000000, 99999999), F.lit("wrong_length"))
            .when(_int_date(c).isNull(), F.lit("impossible")))


def null_future_date(c: Column | str, as_of: _dt.date | str | None = None) -> Column:
    """A date after ``as_of`` (default: today) becomes NULL; no lower bound."""
    c = _col(c)
    limit = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    return F.when(c <= limit, c)


def repair_amount(amount: Column | str, qty: Column | str, price: Column | str) -> Column:
    """``abs(price * qty)`` when the amount is NULL, not positive or differs from it."""
    s, q, p = _col(amount), _col(qty), _col(price)
    expected = F.abs(p * q)
    return F.when(s.isNull() | (s <= 0) | (s != expected), expected).otherwise(s)


def derive_price(amount: Column | str, qty: Column | str, price: Column | str) -> Column:
    """Raw amount / quantity when the price is NULL or not positive, else the price (double)."""
    s, q, p = _col(amount), _col(qty), _col(price)
    derived = s.cast("double") / F.nullif(q, F.lit(0)).cast("double")
    return F.when(p.isNull() | (p <= 0), derived).otherwise(p.cast("double"))


def prefer_source(primary: Column | str, fallback: Column | str, unknown: str = UNKNOWN) -> Column:
    """Primary value unless it is ``unknown`` or NULL; then the fallback; then ``unknown``."""
    p, f = _col(primary), _col(fallback)
    return F.when(p.isNotNull() & (p != F.lit(unknown)), p).otherwise(F.coalesce(f, F.lit(unknown)))


def cast_flag(c: Column | str) -> Column:
    """'Yes'/'No' (any case, surrounding spaces ignored) to a boolean; NULL stays NULL; other text fails."""
    c = _col(c)
    u = norm(c)
    return (F.when(c.isNull(), F.lit(None).cast("boolean"))
            .when(u == F.lit("YES"), F.lit(True))
            .when(u == F.lit("NO"), F.lit(False))
            .otherwise(F.raise_error(F.concat(F.lit("invalid flag: "), c)).cast("boolean")))


def as_text(c: Column | str) -> Column:
    """Render a value as text the way reports compare it: dates yyyy-MM-dd, numbers in decimal."""
    return _col(c).cast("string")


def normalized_name(c: Column | str) -> Column:
    """Trimmed, inner white space runs collapsed to one space, lower-cased."""
    return F.lower(F.regexp_replace(trim_text(c), r"[ \t\r\n\x{00A0}]+", " "))
