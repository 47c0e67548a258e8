"""Cleaning and repair rules as Spark column expressions.

Every function maps ``Column`` to ``Column`` and uses only built-in expressions, so the rules run
inside whole-stage code generation and work unchanged on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.codes import UNKNOWN

_INT_TEXT = r"^[+-]?[0-9]+$"
_NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_COMPACT_DATE_TEXT = r"^[0-9]{8}$"
_INT_LIMIT = 2147483648.0


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: Column | str) -> Column:
    """Remove leading and trailing spaces; tabs and other characters stay."""
    return F.trim(col_(c))


def to_int(c: Column | str) -> Column:
    """Whole-number text (outer spaces ignored) as a 32-bit integer, else NULL (``abc``, ``1e5``, ``12.5``)."""
    t = F.trim(col_(c))
    return F.when(t.rlike(_INT_TEXT), t.try_cast("int"))


def to_number(c: Column | str) -> Column:
    """Decimal text (outer spaces ignored, exponent allowed) as a double, else NULL."""
    t = F.trim(col_(c))
    return F.when(t.rlike(_NUMBER_TEXT), t.try_cast("double"))


def truncate_to_int(c: Column | str) -> Column:
    """A double truncated toward zero to a 32-bit integer; NULL outside the integer range."""
    d = col_(c)
    return F.when((d > -_INT_LIMIT) & (d < _INT_LIMIT), d.cast("int"))


def strip_separator(c: Column | str, sep: str = "-") -> Column:
    """Remove every occurrence of a separator, such as the hyphen in a customer number."""
    return F.replace(col_(c), F.lit(sep), F.lit(""))


def strip_prefix(c: Column | str, prefix: str) -> Column:
    """Remove one leading prefix, case-sensitively."""
    c = col_(c)
    return F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, 1 << 30)).otherwise(c)


def category_of(c: Column | str, head: int = 5) -> Column:
    """Category id: the first ``head`` characters of a product key with ``-`` turned into ``_``."""
    return F.replace(F.substring(col_(c), 1, head), F.lit("-"), F.lit("_"))


def number_after(c: Column | str, start: int = 7) -> Column:
    """Product number: the key from character ``start`` on (empty when the key is shorter)."""
    return F.substring(col_(c), start, 1 << 30)


def decode_labels(c: Column | str, mapping: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Trim, upper-case and map a code; anything else, NULL included, gets ``default``."""
    code = F.upper(F.trim(col_(c)))
    expr = None
    for key, label in mapping.items():
        expr = F.when(code == key, label) if expr is None else expr.when(code == key, label)
    return expr.otherwise(default)


def standardize_values(c: Column | str, aliases: Mapping[str, str], blank: str = UNKNOWN) -> Column:
    """Trim and map aliases case-sensitively; empty or NULL gives ``blank``; other values pass trimmed."""
    t = F.trim(col_(c))
    expr = F.when(t.isNull() | (t == ""), blank)
    for key, label in aliases.items():
        expr = expr.when(t == key, label)
    return expr.otherwise(t)


def fill_default(c: Column | str, value) -> Column:
    """Replace NULL by a default value."""
    return F.coalesce(col_(c), F.lit(value))


def parse_iso_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text (outer spaces ignored) naming a real calendar day, else NULL."""
    t = F.trim(col_(c))
    return F.when((F.length(t) == 10) & t.rlike(_ISO_DATE_TEXT), t.try_cast("date"))


def parse_compact_date(c: Column | str) -> Column:
    """``yyyyMMdd`` text naming a real day; ``0``, another length or an impossible day give NULL."""
    t = col_(c)
    # a cast costs a fraction of what parsing by a pattern does
    day = F.concat_ws("-", F.substring(t, 1, 4), F.substring(t, 5, 2), F.substring(t, 7, 2))
    return F.when((F.length(t) == 8) & t.rlike(_COMPACT_DATE_TEXT), day.try_cast("date"))


def null_after(c: Column | str, as_of) -> Column:
    """A date later than ``as_of`` becomes NULL; ``as_of`` itself is kept."""
    d = col_(c)
    return F.when(d <= F.lit(as_of).cast("date"), d)


def expected_amount(quantity: Column, price: Column) -> Column:
    """Quantity times the integer part of the absolute unit price."""
    return quantity * F.floor(F.abs(price)).cast("double")


def repair_amount(amount: Column, quantity: Column, price: Column) -> Column:
    """Line amount: recomputed when missing, not positive or inconsistent with quantity and price.

    All three inputs are the raw parsed values, so the repaired amount can still differ from the
    repaired price times quantity.
    """
    e = expected_amount(quantity, price)
    return (F.when(amount.isNull() | (amount <= 0), e)
            .when(e.isNotNull() & (amount != e), e)
            .otherwise(amount))


def repair_price(amount: Column, quantity: Column, price: Column) -> Column:
    """Unit price: raw amount / quantity when the price is missing or not positive (NULL for zero quantity)."""
    return F.when(price.isNull() | (price <= 0), F.try_divide(amount, quantity)).otherwise(price)


def prefer_source(primary: Column, fallback: Column, unknown: str = UNKNOWN) -> Column:
    """The primary value unless it is the unknown label; then the fallback; then the unknown label."""
    return F.when(primary != unknown, primary).otherwise(F.coalesce(fallback, F.lit(unknown)))


def ends_with_suffix(name: Column | str, suffix: str) -> Column:
    """Case-sensitive suffix test used to route files to feeds."""
    return col_(name).endswith(suffix)
