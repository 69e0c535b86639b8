"""JSON payload access.

Spark's readers give numbers in a form of their own (``1.50`` as ``1.5``, ``1e3`` as ``1000.0``) and don't tell a
JSON null from a missing key. So :func:`marked` first writes every number and null of a payload as a string that starts
with ``#``, and lets every string start with ``~``. Values read from a marked text by :func:`fields` keep their
source text and their type: ``~`` a string, ``#`` a number or null, a brace or bracket an object or array, else a boolean;
SQL NULL is a missing key. Of repeated keys the last one counts."""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: What stands between the quotes of a JSON string.
BODY = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
JSON_NULL = "#null"


def is_json_text(text: Column | str) -> Column:
    """Whether a text is one complete JSON value (repeated keys are allowed). It is read as
    the first of two array elements, so nothing may be missing or follow."""
    c = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), c, F.lit(",0]"))) == 2, F.lit(False))


def is_object_text(text: Column | str) -> Column:
    """Whether a text is one complete JSON object."""
    c = F.col(text) if isinstance(text, str) else text
    return F.startswith(F.ltrim(c, F.lit(" \t\r\n")), F.lit("{")) & is_json_text(c)


def marked(text: Column | str) -> Column:
    """A JSON object with its values marked by type; NULL for any other text."""
    c = F.col(text) if isinstance(text, str) else text
    strings = F.regexp_replace(c, f'"({BODY})"', '"~$1"')
    # Each match starts where the last one ended and passes over whole strings.
    values = F.regexp_replace(strings, rf'\G((?:[^"0-9n-]++|"{BODY}")*+)(-?[0-9][0-9.eE+-]*+|null)', '$1"#$2"')
    return F.when(is_object_text(c), values)


def read_object(marked_object: Column, *names: str) -> Column:
    """Values of an object's keys as one struct, whose fields are named ``~`` and the key."""
    schema = "struct<" + ", ".join(f"`~{n}`: string" for n in names) + ">"
    return F.from_json(F.when(F.startswith(F.ltrim(marked_object, F.lit(" \t\r\n")), F.lit("{")), marked_object), schema)


def fields(marked_object: Column, *names: str) -> dict[str, Column]:
    """Values of an object's keys, from its marked text; all missing when it is no object."""
    read = read_object(marked_object, *names)
    return {n: read[f"~{n}"] for n in names}


def is_null(value: Column) -> Column:
    """Whether a value is a JSON null (false when missing)."""
    return F.coalesce(value == JSON_NULL, F.lit(False))


def is_string(value: Column) -> Column:
    return F.startswith(value, F.lit("~"))


def is_number(value: Column) -> Column:
    return F.startswith(value, F.lit("#")) & (value != JSON_NULL)


def _bare(value: Column) -> Column:
    """JSON text of an object or array without its marks."""
    numbers = F.regexp_replace(value, rf'\G((?:[^"]++|"~{BODY}")*+)"#([^"]*+)"', "$1$2")
    return F.regexp_replace(numbers, f'"~({BODY})"', '"$1"')


def text_of(value: Column) -> Column:
    """Strings unquoted with escapes decoded, numbers as they were sent, other values as JSON text, JSON null as
    'null', a missing key as NULL."""
    return F.when(is_string(value) | F.startswith(value, F.lit("#")), F.substring(value, 2, 2**31 - 1)).when(
        value.isin("true", "false"), value).otherwise(_bare(value))


def json_of(value: Column) -> Column:
    """JSON text of any value; NULL for a missing key."""
    quoted = F.to_json(F.array(F.substring(value, 2, 2**31 - 1)))
    return F.when(is_string(value), F.substring(quoted, F.lit(2), F.length(quoted) - 2)).otherwise(text_of(value))
