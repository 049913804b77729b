"""Text and number column helpers.

All helpers take and return ``Column`` objects built from built-in Spark SQL
functions, so they stay inside whole-stage code generation; none is a Python
UDF.  NULL handling follows the cleaning rules of the feeds:

* text is trimmed of blanks and an empty result counts as missing;
* a number is read only from a *plain decimal* (optional sign, digits with an
  optional point and fraction, optional exponent); anything else, such as
  ``12D``, ``1,200`` or ``n/a``, is missing.  Spark's own cast would accept
  ``12D`` as 12, hence the pattern guard;
* keys are padded with zeros on the left but never cut, and a missing part is
  written as the text ``NA`` so that keys built from missing parts still join.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits with an optional point and fraction
# (or a leading point), optional exponent.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Trim blanks from both ends; an empty result becomes NULL."""
    t = F.trim(_col(c))
    return F.when(t != "", t)


def plain_number(c: Column | str) -> Column:
    """Read trimmed text as a double when it is a plain decimal, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def digits_text(c: Column | str) -> Column:
    """Keep only the ASCII digits, in order ('' when there are none)."""
    return F.regexp_replace(_col(c), "[^0-9]", "")


def digits_number(c: Column | str) -> Column:
    """The ASCII digits read as a whole number (double); NULL when none."""
    d = digits_text(c)
    return F.when(d != "", d.try_cast("double"))


def whole_number_text(c: Column | str) -> Column:
    """The ASCII digits written as a whole number: no leading zeros, '0' for
    all zeros, NULL when there is no digit.  Works on text, so numbers of any
    length keep every digit."""
    d = digits_text(c)
    stripped = F.regexp_replace(d, "^0+(?=[0-9])", "")
    return F.when(d != "", stripped)


def strip_order_prefix(c: Column | str) -> Column:
    """Remove everything up to and including the last hyphen."""
    return F.regexp_replace(_col(c), "^.*-", "")


def pad_left(c: Column | str, width: int) -> Column:
    """Left-pad with '0' to ``width`` characters; longer text is never cut and
    NULL stays NULL."""
    x = _col(c)
    return F.when(F.length(x) < width, F.lpad(x, width, "0")).otherwise(x)


def key_part(c: Column | str) -> Column:
    """A key component: the text itself, or 'NA' when it is missing."""
    return F.coalesce(_col(c), F.lit("NA"))


def reference_location(c: Column | str) -> Column:
    """Location part of an invoice reference: all but the last five
    characters.  For a reference shorter than five characters the end index
    counts from the back, which keeps the first max(0, 2n-4) characters."""
    x = _col(c)
    n = F.length(x)
    keep = F.when(n >= 5, n - 5).otherwise(F.greatest(n * 2 - 4, F.lit(0)))
    return x.substr(F.lit(1), keep)


def reference_bill(c: Column | str) -> Column:
    """Bill-of-lading part of an invoice reference: the last five characters,
    or all of them when shorter."""
    x = _col(c)
    return F.when(x.isNotNull(), F.right(x, F.lit(5)))


def clean_name(c: Column | str) -> Column:
    """Snake-case a column heading: lower case, each run of characters other
    than ASCII letters and digits becomes one underscore, no leading or
    trailing underscore."""
    lowered = F.lower(_col(c))
    snake = F.regexp_replace(lowered, "[^a-z0-9]+", "_")
    return F.regexp_replace(snake, "^_+|_+$", "")


def clean_name_py(name: str) -> str:
    """The same rule as :func:`clean_name` for a heading known on the driver."""
    import re

    snake = re.sub(r"[^a-z0-9]+", "_", name.lower())
    return snake.strip("_")
