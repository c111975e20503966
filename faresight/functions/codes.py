"""Code decoding and text-to-number parsing."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vendor codes of the trip records and their names; other codes decode to null.
VENDOR_NAMES = {1: "Creative Mobile Technologies", 2: "VeriFone Inc.", 4: "Unknown/Other"}

# Payment codes of the trip records and their descriptions.
PAYMENT_TYPES = {1: "Credit card", 2: "Cash", 3: "No charge", 4: "Dispute", 5: "Unknown", 6: "Voided trip"}


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def decode_codes(col: Column | str, mapping: dict, default=None) -> Column:
    """Code to label through a literal map (constant-folded by Catalyst);
    unmapped codes give ``default`` (a value, a Column, or null)."""
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    value = F.try_element_at(lookup, _c(col))
    if default is None:
        return value
    return F.coalesce(value, default if isinstance(default, Column) else F.lit(default))


def parse_int_text(col: Column | str, to: str = "int") -> Column:
    """Text id to integer after trimming blanks; null when not an integer."""
    return F.trim(_c(col).cast("string")).try_cast(to)


def whole_number_int(col: Column | str, to: str = "int") -> Column:
    """Text or number to integer when it is a whole number (``"1.0"`` is 1);
    anything else, including ``""`` and ``"x"``, is null.  Never fails."""
    c = _c(col)
    d = F.trim(c.cast("string")).try_cast("decimal(38,10)")
    return F.when(d == F.floor(d), d.try_cast(to))


def base_id(col: Column | str) -> Column:
    """Short id of a dispatching base number such as ``B02884``.

    Blanks are trimmed and the first character dropped; the rest is read as a
    decimal number n.  The prefix is ``s/`` when 7 divides n, else ``a/`` when
    3 does, else ``e/``; then n in lower-case hex, at least three digits.
    """
    n = F.substring(F.trim(_c(col)), 2, 1 << 20).try_cast("bigint")
    prefix = F.when(n % 7 == 0, F.lit("s/")).when(n % 3 == 0, F.lit("a/")).otherwise(F.lit("e/"))
    return F.when(n.isNotNull(), F.concat(prefix, F.format_string("%03x", n)))
