"""Display labels for money, ratings, votes, runtimes, years and texts.

One-decimal labels use ``format_number``, which rounds the exact binary
value half-to-even like Python's ``format(x, '.1f')``; its grouping commas
are stripped where the label has none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NA = "N/A"
NO_DESCRIPTION = "No description available."
NO_TAGLINE = "No tagline available"


def _one_decimal(x: Column) -> Column:
    return F.regexp_replace(F.format_number(x, 1), ",", "")


def money_label(value: Column) -> Column:
    """'N/A' for missing or zero; '$x.xB' from 1e9, '$x.xM' from 1e6, else
    '$' and grouped digits.  The value is truncated to a whole number first
    and the unit is chosen before rounding."""
    v = _truncate(value)
    d = v.cast("double")
    return (
        F.when(v.isNull() | (v == 0), F.lit(NA))
        .when(v >= F.lit(1_000_000_000), F.concat(F.lit("$"), _one_decimal(d / F.lit(1e9)), F.lit("B")))
        .when(v >= F.lit(1_000_000), F.concat(F.lit("$"), _one_decimal(d / F.lit(1e6)), F.lit("M")))
        .otherwise(F.concat(F.lit("$"), F.format_number(v, 0)))
    )


def _truncate(value: Column) -> Column:
    """Whole number toward zero; null for missing, NaN or out-of-range."""
    d = value.try_cast("double")
    return F.when(~F.isnan(d), d.try_cast("bigint"))


def rating_label(value: Column) -> Column:
    d = value.try_cast("double")
    return F.when(d.isNull() | F.isnan(d), F.lit(NA)).otherwise(_one_decimal(d))


def votes_label(value: Column) -> Column:
    v = _truncate(value)
    return F.when(v.isNull(), F.lit(NA)).otherwise(F.format_number(v, 0))


def runtime_label(value: Column) -> Column:
    v = _truncate(value)
    return F.when(v.isNull(), F.lit(NA)).otherwise(F.concat(v.cast("string"), F.lit(" min")))


def year_label(date_text: Column) -> Column:
    """First four characters of the date text when it has four, else 'N/A'."""
    return F.when(F.length(date_text) >= 4, F.substring(date_text, 1, 4)).otherwise(F.lit(NA))


def _is_nan_text(x: Column) -> Column:
    return F.lower(x) == F.lit("nan")


def tagline_text(tagline: Column) -> Column:
    """'' for a null tagline or the text 'nan' in any case."""
    return F.when(tagline.isNull() | _is_nan_text(tagline), F.lit("")).otherwise(tagline)


def overview_text(overview: Column) -> Column:
    """A placeholder for a null overview or 'nan'; '' stays ''."""
    return F.when(overview.isNull() | _is_nan_text(overview), F.lit(NO_DESCRIPTION)).otherwise(overview)


def tagline_shown(tagline: Column) -> Column:
    return F.when(tagline == F.lit(""), F.lit(NO_TAGLINE)).otherwise(tagline)


def genres_shown(genres: Column) -> Column:
    return F.when(F.size(genres) > 0, genres).otherwise(F.array(F.lit(NA)))
