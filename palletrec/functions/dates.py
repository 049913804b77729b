"""Date helpers: mixed-format legacy dates and spreadsheet day serials.

Legacy ship dates arrive in many shapes.  They are read month-first and only
when that gives no valid date, year-first:

* month-day-year: ``M/d/yyyy``, ``M/d/yy`` (years 00-68 are 20xx, 69-99 are
  19xx), eight digits ``MMddyyyy``, six digits ``MMddyy``;
* year-month-day: ``yyyy-M-d`` with an optional time of day, eight digits
  ``yyyyMMdd``, six digits ``yyMMdd``.

``/``, ``-`` and ``.`` are interchangeable separators; months and days may have
one or two digits.  Each shape is a regular expression whose replacement
rewrites the text to year-month-day, and ``try_to_date`` rejects impossible
dates (month 13, 31 February, year 0), so a failed month-first reading falls
through to the year-first one.  Everything stays in built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from palletrec.functions.text import clean_text, plain_number

# Spreadsheet day serials count days from this date.
SERIAL_EPOCH = "1899-12-30"
# Serial range that maps into the dates Spark can hold (0001-01-01 .. 9999-12-31).
_SERIAL_MIN = -693593
_SERIAL_MAX = 2958465

_Y4 = r"((?!0000)[0-9]{4})"   # a four-digit year; there is no year 0
_MD = r"([0-9]{1,2})"          # a month or day of one or two digits
_YY20 = r"([0-5][0-9]|6[0-8])"  # two-digit years read as 20xx
_YY19 = r"(69|[7-9][0-9])"      # two-digit years read as 19xx
_TIME = r"([ T][0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([/.][0-9]*)?)?)?"

# Each accepted shape, as a pattern over the separator-normalised text and a
# replacement that rewrites it to year-month-day; month-first shapes first.
MONTH_FIRST = [
    (rf"^{_MD}/{_MD}/{_Y4}$", "$3-$1-$2"),
    (rf"^{_MD}/{_MD}/{_YY20}$", "20$3-$1-$2"),
    (rf"^{_MD}/{_MD}/{_YY19}$", "19$3-$1-$2"),
    (rf"^([0-9]{{2}})([0-9]{{2}}){_Y4}$", "$3-$1-$2"),
    (rf"^([0-9]{{2}})([0-9]{{2}}){_YY20}$", "20$3-$1-$2"),
    (rf"^([0-9]{{2}})([0-9]{{2}}){_YY19}$", "19$3-$1-$2"),
]
YEAR_FIRST = [
    (rf"^{_Y4}/{_MD}/{_MD}{_TIME}$", "$1-$2-$3"),
    (rf"^{_Y4}([0-9]{{2}})([0-9]{{2}})$", "$1-$2-$3"),
    (rf"^{_YY20}([0-9]{{2}})([0-9]{{2}})$", "20$1-$2-$3"),
    (rf"^{_YY19}([0-9]{{2}})([0-9]{{2}})$", "19$1-$2-$3"),
]


def parse_mixed_date(c: Column | str) -> Column:
    """Parse a legacy ship date written month-first or year-first.

    Each shape that matches rewrites the text to year-month-day with one
    ``regexp_replace``, read by ``try_to_date``; the first shape that yields
    a valid date wins.  Branches only parse text their shape matches, and the
    expression stays small inside aggregations."""
    s = F.regexp_replace(clean_text(c), "[-.]", "/")
    attempts = [F.when(s.rlike(pattern),
                       F.try_to_date(F.regexp_replace(s, pattern, to), "yyyy-M-d"))
                for pattern, to in MONTH_FIRST + YEAR_FIRST]
    return F.coalesce(*attempts)


def serial_to_date(c: Column | str) -> Column:
    """Spreadsheet day serial held as text -> date (1899-12-30 plus the whole
    days; a fraction of a day is dropped).  Text that is not a plain decimal,
    and serials outside the representable date range, give NULL."""
    x = plain_number(c)
    days = F.floor(x)
    in_range = days.between(_SERIAL_MIN, _SERIAL_MAX)
    return F.when(in_range, F.date_add(F.lit(SERIAL_EPOCH).cast("date"), days.cast("int")))
