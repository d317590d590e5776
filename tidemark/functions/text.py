"""Text rules for numbers, dates and symbols, as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The patterns end in \z: a $ would also match before a final line break.
# Plain decimal notation: optional sign, digits with an optional fraction, no
# blanks and no exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# Base-10 integer: optional sign and digits, no blanks.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Calendar date written as yyyy-MM-dd.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_text(c) -> Column:
    """A yyyy-MM-dd text as a date; anything else (including impossible
    dates such as 2024-02-30) gives null."""
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def is_date_text(c) -> Column:
    return parse_date_text(c).isNotNull()


def to_double(c) -> Column:
    """The double nearest to a plain decimal text; null when the text is not
    a decimal number or does not fit a finite double."""
    c = _col(c)
    d = F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def is_decimal_text(c) -> Column:
    return to_double(c).isNotNull()


def to_bigint(c) -> Column:
    """A base-10 integer text as bigint; null when it is not one or does not
    fit 64 bits."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def is_integer_text(c) -> Column:
    return to_bigint(c).isNotNull()


def to_decimal_10_4(c) -> Column:
    """A decimal text as decimal(10,4), rounded half up from the text itself;
    null when it is not a decimal number or is 1,000,000 or more in absolute
    value after rounding."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("decimal(10,4)"))


def strip_quotes(c) -> Column:
    """Remove every double quote."""
    return F.replace(_col(c), F.lit('"'), F.lit(""))


def request_url(template: str, symbol) -> Column:
    """Fill a URL template's ``{symbol}`` slot with the URL-encoded symbol."""
    head, _, tail = template.partition("{symbol}")
    return F.concat(F.lit(head), F.url_encode(_col(symbol)), F.lit(tail))
