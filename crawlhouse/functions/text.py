"""Text expressions: hashtag lists, caption tags and case/accent-insensitive keys."""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matching of source names and URLs ignores letter case and accents (composed or
# decomposed) and keeps trailing spaces significant: the ICU root collation at
# primary strength, which Spark names UNICODE_CI_AI.
INSENSITIVE = "UNICODE_CI_AI"
CAPTION_TAG = r"(?U)#([^\s#]+)"


def insensitive(c: Column) -> Column:
    """A string under the case- and accent-insensitive collation; equality, joins
    and grouping on it ignore case and accents."""
    return F.collate(c, INSENSITIVE)


def non_empty(names: Column) -> Column:
    """Drop NULL and empty strings from an array, keeping order."""
    return F.filter(names, lambda x: x.isNotNull() & (x != F.lit("")))


def hashtag_list(names: Column) -> Column:
    """Comma-joined non-empty names in array order; '' when there are none."""
    return F.coalesce(F.array_join(non_empty(names), ","), F.lit(""))


def lower_tags(names: Column) -> Column:
    """Distinct non-empty names lower-cased by Unicode rules."""
    return F.array_distinct(F.transform(non_empty(names), lambda x: F.lower(x)))


def caption_tags(text: Column) -> Column:
    """Tags written in a caption: '#' followed by characters that are neither
    white space nor '#', in order of appearance."""
    return F.regexp_extract_all(text, F.lit(CAPTION_TAG), 1)
