"""Name lists out of serialised JSON cells, as native column expressions.

Cells hold text such as ``[{"id": 18, "name": "Drama"}, ...]``.  They are
parsed into VARIANT values: that accepts single-quoted strings, gives NULL for
text that is not one JSON value (a Python literal with ``None``, text cut short
or followed by more), and keeps elements of mixed kinds so that bad elements can
be dropped one by one instead of losing the whole list.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_ARRAY_OF_VARIANT = "array<variant>"
#: A text that no cell holds.
_MARKER = "end of 5f0c1e7a9b3d4628"


def _computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``; inside array functions ``value`` would otherwise be computed for each time it is used."""
    return F.transform(F.array(value), use)[0]


def json_value(text: Column, single_quotes: bool = True) -> Column:
    """The one JSON value that a text consists of, as VARIANT; NULL for anything else.

    The parser stops after the first value, so the text is read as the first of two
    elements of an array.  Only if the text is one value is the second one the marker:
    whatever else follows the value, a closing bracket too, comes before it.
    Objects may repeat a key if the session allows it (``read_table`` sees to
    that); the last value counts.
    """
    options = {"allowSingleQuotes": str(single_quotes).lower(), "allowNonNumericNumbers": "false"}
    values = F.from_json(F.concat(F.lit("["), text, F.lit(f',"{_MARKER}"]')), _ARRAY_OF_VARIANT, options)

    def if_whole(v: Column) -> Column:
        return F.when((F.size(v) == 2) & (F.try_variant_get(F.try_element_at(v, F.lit(2)), "$", "string") == _MARKER), v[0])

    return _computed_once(values, if_whole)


def json_elements(cell: Column) -> Column:
    """The elements of a JSON array cell; [] for null or unusable cells."""
    parsed = F.try_variant_get(json_value(cell), "$", _ARRAY_OF_VARIANT)
    return F.coalesce(parsed, F.array().cast(_ARRAY_OF_VARIANT))


def _string_field(element: Column, field: str) -> Column:
    """``element.field`` when the element is an object and the field a string."""
    value = F.variant_get(element, f"$.{field}", "variant")
    return F.when(F.schema_of_variant(value) == F.lit("STRING"), F.variant_get(value, "$", "string"))


def names(cell: Column) -> Column:
    """Every string ``name`` of the cell's objects, in array order.

    Elements that are not objects, or whose name is absent, null or not a
    string, are dropped; names keep their case and spacing.
    """
    picked = F.transform(json_elements(cell), lambda e: _string_field(e, "name"))
    return F.filter(picked, lambda n: n.isNotNull())


def director(cell: Column, job: str = "Director") -> Column:
    """[name] of the first element whose job equals ``job`` exactly, else [].

    When that first match carries no string name the result is [] as well;
    later matches are not consulted.
    """
    pairs = F.transform(
        json_elements(cell),
        lambda e: F.struct(
            _string_field(e, "job").alias("job"), _string_field(e, "name").alias("name")
        ),
    )
    first = F.try_element_at(F.filter(pairs, lambda p: p["job"] == F.lit(job)), F.lit(1))
    return _computed_once(first["name"], lambda name: F.when(name.isNotNull(), F.array(name)).otherwise(
        F.array().cast("array<string>")))


def parse_list_text(value: Column) -> Column:
    """Names from a genre value that is list text or already a list.

    A list literal gives its elements as strings, unchanged; a literal that
    is not a list gives []; text that does not parse has every bracket and
    quote removed, is split on commas, and each piece is trimmed, blanks
    dropped.  Single-quoted strings count as literals.
    """
    parsed = json_value(value)
    is_list = F.schema_of_variant(parsed).startswith("ARRAY")
    as_list = F.coalesce(
        F.try_variant_get(parsed, "$", "array<string>"), F.array().cast("array<string>")
    )
    loose = F.transform(F.split(F.translate(value, "[]'\"", ""), ","), lambda p: F.regexp_replace(p, r"(?U)^\s+|\s+$", ""))
    loose = F.filter(loose, lambda p: p != F.lit(""))
    return (
        F.when(value.isNull(), F.array().cast("array<string>"))
        .when(parsed.isNotNull(), F.when(is_list, as_list).otherwise(F.array().cast("array<string>")))
        .otherwise(loose)
    )


def genre_names(value: Column, dtype: str) -> Column:
    """Genre names from an array column (unchanged) or a text column."""
    if dtype.startswith("array"):
        return F.coalesce(value, F.array().cast("array<string>"))
    return parse_list_text(value)
