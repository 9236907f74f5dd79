"""Column expressions for splitting lines into tokens and naming files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Word separators of the corpus jobs: space, tab, carriage return, form feed and vertical tab.
WORD_SEPARATORS = "[ \\t\\r\\f\\x0B]+"

#: Field separators of the line formats that split on "white space": space, tab and carriage return.
FIELD_SPACE = "[ \\t\\r]"


def base_name(path: Column | str) -> Column:
    """The part of a path after its last ``/``, taken literally (no URL decoding)."""
    return F.substring_index(F.col(path) if isinstance(path, str) else path, "/", -1)


def split_words(line: Column | str) -> Column:
    """Split on runs of word separators; the array may hold empty strings at the ends."""
    return F.split(F.col(line) if isinstance(line, str) else line, WORD_SEPARATORS)


def strip_chars(value: Column, char_class: str) -> Column:
    """Remove characters of ``char_class`` (a regex class such as ``[ \\t\\r]``) at both ends."""
    return F.regexp_replace(value, f"^{char_class}+|{char_class}+$", "")


def java_split(value: Column, sep_class: str) -> Column:
    """Split like Java's ``String.split`` on a one-character separator class.

    Leading and inner empty tokens are kept, trailing empty tokens are dropped, an empty string gives one
    empty token and a string made only of separators gives no token.
    """
    trimmed = F.regexp_replace(value, f"{sep_class}+$", "")
    return (
        F.when(value == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, sep_class))
    )


def drop_one_trailing_cr(value: Column) -> Column:
    """Drop a single carriage return at the end of a line."""
    return F.regexp_replace(value, "\\r\\z", "")
