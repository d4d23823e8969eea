"""Column expressions that clean, type and validate delivered payroll text.

Every function returns a built-in Spark ``Column`` so the work stays inside whole-stage
code generation; none of them is a Python UDF.

Typing is *strict* by default: a value that cannot be typed raises an error and fails the
job, whatever the session's ANSI setting.  ``strict=False`` returns NULL instead, which the
audits use to count failures without stopping.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paystar.schemas import HOURS, MONEY

# What a raw money value must look like: optional '-', optional '$', digits and commas,
# optional '.', digits.  Matched against the untrimmed text, anchored at both ends.
MONEY_PATTERN = r"^-?[$]?[0-9,]*\.?[0-9]*\z"
# What a raw start date must look like: two-digit month, two-digit day, four-digit year.
DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
# Dates are read month/day/year, with or without zero padding.
DATE_FORMAT = "M/d/yyyy"

# A word starts after any character that is neither a letter nor a digit.
_WORD_BREAK = r"(?<=[^\p{L}\p{Nd}])"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """Trim spaces (only spaces) and turn the empty string into NULL; case is kept."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def is_blank(c) -> Column:
    """True when the value is NULL or consists only of spaces (tabs are not blank)."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def title_case(c) -> Column:
    """Trim spaces, then upper-case the first letter of every word and lower-case the rest.

    A word starts after any non-alphanumeric character, so ``HRA/DEPT`` becomes
    ``Hra/Dept`` and ``CHILDREN'S`` becomes ``Children'S``.  Blank stays ``''``.
    Spark's own ``initcap`` only starts words after spaces, so the text is cut after
    every non-alphanumeric character and each piece is capitalised on its own.  Texts of
    ASCII letters, digits and spaces alone, which most are, need no cut.
    """
    text = F.trim(_col(c))
    pieces = F.split(text, _WORD_BREAK)
    return F.when(text.rlike(r"^[A-Za-z0-9 ]*+\z"), F.initcap(text)).otherwise(
        F.array_join(F.transform(pieces, lambda w: F.initcap(w)), "")
    )


def require_typed(source, typed, what: str) -> Column:
    """``typed``, but raise when ``source`` is present and ``typed`` is NULL."""
    source, typed = _col(source), _col(typed)
    return F.when(
        source.isNotNull() & typed.isNull(),
        F.raise_error(F.concat(F.lit(f"cannot read {what} from '"), source, F.lit("'"))),
    ).otherwise(typed)


def _checked(source: Column, typed: Column, what: str, strict: bool) -> Column:
    """``typed``, but raise when ``source`` is present and could not be typed."""
    if not strict:
        return typed
    return F.when(
        source.isNotNull() & typed.isNull(),
        F.raise_error(F.concat(F.lit(f"cannot read {what} from '"), source, F.lit("'"))),
    ).otherwise(typed)


def money_text(c) -> Column:
    """The text a money value is typed from: trimmed, without '$' and ',', empty as NULL."""
    return F.nullif(F.translate(F.trim(_col(c)), "$,", ""), F.lit(""))


def parse_money(c, strict: bool = True) -> Column:
    """Trim, drop every '$' and ',', map empty to NULL and type as decimal(14,2).

    Half cents round away from zero.  ``N/A``, ``-``, ``.`` and values with more than
    12 integer digits fail.
    """
    text = money_text(c)
    return _checked(text, text.try_cast(MONEY), "money", strict)


def parse_hours(c, strict: bool = True) -> Column:
    """Trimmed text to decimal(10,2); thousands commas are not removed, so '1,820' fails."""
    text = blank_to_null(c)
    return _checked(text, text.try_cast(HOURS), "hours", strict)


def parse_year(c, strict: bool = True) -> Column:
    """Trimmed text to smallint; '2020.0' and '40000' fail."""
    text = blank_to_null(c)
    return _checked(text, text.try_cast("smallint"), "fiscal year", strict)


def parse_date(c, strict: bool = True) -> Column:
    """Trimmed month/day/year text to a date; impossible dates such as 02/30/2020 fail."""
    text = blank_to_null(c)
    return _checked(text, F.try_to_date(text, DATE_FORMAT), "date", strict)


def fails_pattern(c, pattern: str) -> Column:
    """True when a value is present, not blank, and its untrimmed text does not match."""
    c = _col(c)
    return c.isNotNull() & (F.trim(c) != F.lit("")) & ~c.rlike(pattern)


def limit_length(c, limit: int, name: str) -> Column:
    """The value itself, but raise when it is longer than ``limit`` characters."""
    c = _col(c)
    return F.when(
        F.char_length(c) > F.lit(limit),
        F.raise_error(F.lit(f"{name} is longer than {limit} characters")),
    ).otherwise(c)


def value_shape(c) -> Column:
    """A value's shape: each ASCII digit becomes '9' and each ASCII letter 'A'."""
    return F.regexp_replace(F.regexp_replace(_col(c), "[0-9]", "9"), "[A-Za-z]", "A")
