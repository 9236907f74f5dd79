"""Ingest rules: raw ``(path, line)`` rows in, typed rows out, every row either accepted or set aside.

Each ``parse_*`` function keeps every input row and adds the typed columns plus ``reason``: null for an
accepted row, otherwise why it was not accepted. ``accepted`` and ``quarantined`` split the result, and
``write_split`` writes both halves in one pass over the input. All rules are column expressions, so a
parse is a single projection inside whole-stage code generation, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.parse import (
    ACCESS_LOG_HEAD,
    REPORT_TIME,
    access_log_time,
    strict_long,
    strict_timestamp,
)
from quarry.functions.text import FIELD_SPACE, base_name, drop_one_trailing_cr, strip_chars

#: Reasons recorded for rows that are not accepted. ``SKIP_*`` rows are blank lines or headers.
SKIP_BLANK = "blank"
SKIP_HEADER = "header"
SKIP_REASONS = (SKIP_BLANK, SKIP_HEADER)


def _reason(*rules: tuple[Column, str]) -> Column:
    """The first reason whose condition holds, or null when none does (the row is accepted).

    A row without a line is always set aside.
    """
    expr = None
    for cond, why in ((F.col("line").isNull(), "missing line"), *rules):
        expr = F.when(cond, F.lit(why)) if expr is None else expr.when(cond, F.lit(why))
    return expr


def bind(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add ``exprs`` as columns that are computed once per row.

    Catalyst inlines a projected expression into every later expression and filter that uses it, so a
    split or a JSON parse referenced ten times would run ten times per row. Producing the values through a
    one-row generator (``inline`` of a one-element array) makes them plain attributes for what follows:
    later projections cannot be merged into it and filters on them cannot be pushed below it.
    """
    return df.select("*", F.inline(F.array(F.struct(*[e.alias(n) for n, e in exprs.items()]))))


def accepted(parsed: DataFrame, *cols: str) -> DataFrame:
    rows = parsed.where(F.col("reason").isNull())
    return rows.select(*cols) if cols else rows.drop("reason")


def quarantined(parsed: DataFrame) -> DataFrame:
    """Rows not accepted, with path, line and the reason."""
    return parsed.where(F.col("reason").isNotNull()).select("path", "line", "reason")


def write_split(parsed: DataFrame, typed: list[str], out: str, mode: str = "overwrite") -> None:
    """Write accepted rows to ``out/outcome=accepted`` and set-aside rows to ``out/outcome=quarantined``.

    One pass: the writer routes rows by the ``outcome`` column, so the input is parsed once.
    """
    ok = F.col("reason").isNull()
    cols = [F.when(ok, F.col(c)).alias(c) for c in typed if c not in ("path", "line")]
    (
        parsed.select(
            "path",
            *cols,
            F.when(~ok, F.col("line")).alias("line"),
            "reason",
            F.when(ok, F.lit("accepted")).otherwise(F.lit("quarantined")).alias("outcome"),
        )
        .write.mode(mode)
        .partitionBy("outcome")
        .parquet(out)
    )


#: Characters of a blank line: space, tab, line feed, vertical tab, form feed and carriage return.
BLANK = "^[ \\t\\n\\x0B\\f\\r]*$"


#: What to do with rows that are not accepted: stop the job, drop them, or keep them with their reason.
ON_ERROR = ("fail", "drop", "keep")


class RejectedRows(ValueError):
    """Raised by :func:`with_policy` under ``on_error='fail'`` when some rows were not accepted."""


def with_policy(parsed: DataFrame, on_error: str = "fail", typed: list[str] | None = None) -> DataFrame:
    """Apply an error policy to a parsed table (blank and header rows are always dropped).

    ``drop`` returns the accepted rows; ``keep`` returns every row that is not blank or a header, with
    the ``reason`` column (null when accepted); ``fail`` checks first that no row was rejected and raises
    :class:`RejectedRows` with an example otherwise, then returns the accepted rows.
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    cols = typed or [c for c in parsed.columns if c != "reason"]
    if on_error == "keep":
        return parsed.where(F.col("reason").isNull() | ~F.col("reason").isin(*SKIP_REASONS)).select(*cols, "reason")
    if on_error == "fail":
        bad = parsed.where(F.col("reason").isNotNull() & ~F.col("reason").isin(*SKIP_REASONS))
        example = bad.select("line", "reason").first()
        if example is not None:
            raise RejectedRows(f"rejected line {example['line']!r}: {example['reason']}")
    return accepted(parsed, *cols)


def parse_delimited(
    lines: DataFrame,
    sep: str,
    fields: dict[str, tuple[int, str]],
    header: str | None = None,
    required: tuple[str, ...] = (),
) -> DataFrame:
    """Split lines on the regular expression ``sep`` and pick typed fields by position.

    ``fields`` maps an output name to ``(index, type)`` with type ``string`` (as written) or ``long``
    (optional sign and ASCII digits, 64-bit). A line is accepted when every field exists, every ``long``
    parses and every ``required`` string is non-empty; blank lines and lines whose first field equals
    ``header`` are skipped.
    """
    split = bind(lines.select("path", "line"), _f=F.split(drop_one_trailing_cr(F.col("line")), sep))
    f = F.col("_f")
    exprs = {}
    for name, (index, kind) in fields.items():
        raw = F.get(f, index)
        exprs[name] = strict_long(raw) if kind == "long" else raw
    typed = bind(split, **exprs)
    missing = F.lit(False)
    for name in fields:
        missing = missing | F.col(name).isNull()
    empty = F.lit(False)
    for name in required:
        empty = empty | (F.col(name) == "")
    is_header = F.lit(False) if header is None else (F.get(f, 0) == header)
    return typed.withColumn(
        "reason",
        _reason(
            (is_blank(F.col("line")), SKIP_BLANK),
            (is_header, SKIP_HEADER),
            (missing, "missing or unreadable field"),
            (empty, "empty required field"),
        ),
    ).drop("_f")


def is_blank(line: Column) -> Column:
    return line.rlike(BLANK)


# -- telecom usage records -------------------------------------------------------------------------------

TRAFFIC_COLUMNS = ["path", "phone", "report_ts", "up_packets", "down_packets", "up_bytes", "down_bytes"]


def parse_traffic(lines: DataFrame, more: dict[str, int] | None = None) -> DataFrame:
    """Tab-separated usage records: field 1 phone, fields 6-9 packet and byte counters, field 0 report time.

    A line needs at least 10 fields and integer counters (optional ``-``, digits, 64-bit). A bad report
    time gives a null ``report_ts`` and does not reject the line. ``more`` names further fields to keep, as written,
    by their position from 0.
    """
    split = bind(lines.select("path", "line"), _f=F.split(drop_one_trailing_cr(F.col("line")), "\t"))
    f = F.col("_f")
    counters = {
        name: strict_long(F.get(f, i), "-")
        for name, i in (("up_packets", 6), ("down_packets", 7), ("up_bytes", 8), ("down_bytes", 9))
    }
    parsed = bind(
        split,
        phone=F.get(f, 1),
        report_ts=strict_timestamp(F.get(f, 0), *REPORT_TIME),
        **counters,
        **{name: F.get(f, i) for name, i in (more or {}).items()},
        _n=F.size(f),
    ).drop("_f")
    bad_counter = F.lit(False)
    for name in counters:
        bad_counter = bad_counter | F.col(name).isNull()
    return parsed.withColumn(
        "reason",
        _reason(
            (is_blank(F.col("line")), SKIP_BLANK),
            (F.col("_n") < 10, "fewer than 10 fields"),
            (bad_counter, "counter is not a 64-bit integer"),
        ),
    ).drop("_n")


# -- web access log --------------------------------------------------------------------------------------

ACCESS_COLUMNS = ["path", "ip", "ts"]


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Visitor hits: the IP token before ``' - - ['`` or ``'--['`` and the time after it, as UTC.

    Hour 24 is hour 00 of the same date; impossible dates are rejected; anything after the seconds,
    the zone offset included, is ignored.
    """
    line = F.col("line")
    head = bind(
        lines.select("path", "line"),
        _m=line.rlike(ACCESS_LOG_HEAD),
        _ip=F.regexp_extract(line, ACCESS_LOG_HEAD, 1),
        _t=F.regexp_extract(line, ACCESS_LOG_HEAD, 2),
    )
    matched = F.col("_m")
    return bind(
        head, ip=F.when(matched, F.col("_ip")), ts=F.when(matched, access_log_time(F.col("_t")))
    ).drop("_ip", "_t").withColumn(
        "reason",
        _reason(
            (is_blank(line), SKIP_BLANK),
            (~matched, "no visitor and time at line start"),
            (F.col("ts").isNull(), "impossible time"),
        ),
    ).drop("_m")


def hits(lines: DataFrame) -> DataFrame:
    """Accepted ``(ip, ts)`` hits of an access log."""
    return accepted(parse_access_log(lines), "ip", "ts")


# -- phone trajectories ----------------------------------------------------------------------------------

TRACK_COLUMNS = [
    "path", "phone", "ap", "area", "cell", "start_text", "start_key", "end_text", "direction", "measure", "state",
]


def parse_tracks(lines: DataFrame) -> DataFrame:
    """Nine white-space separated fields with an integer measure in field 7."""
    split = bind(lines.select("path", "line"), _f=F.split(strip_chars(F.col("line"), FIELD_SPACE), FIELD_SPACE + "+"))
    f = F.col("_f")
    names = ["phone", "ap", "area", "cell", "start_text", "end_text", "direction", "measure", "state"]
    cols = {n: F.get(f, i) for i, n in enumerate(names)}
    cols["measure"] = strict_long(cols["measure"], "-")
    return bind(
        split, **cols, start_key=F.substring_index(F.get(f, 4), ".", 1), _n=F.size(f)
    ).drop("_f").withColumn(
        "reason",
        _reason(
            (is_blank(F.col("line")), SKIP_BLANK),
            (F.col("_n") != 9, "not 9 fields"),
            (F.col("measure").isNull(), "measure is not an integer"),
        ),
    ).drop("_n")


# -- JSON lines ------------------------------------------------------------------------------------------

FEED_COLUMNS = ["path", "kind", "id", "user_id", "name", "text", "created_at"]

#: Strict JSON: no single-quoted strings and no bare NaN; text that does not parse is captured instead of read.
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "_malformed"}

#: What stands before a number, strings as a whole, then the number. ``\G`` goes on where the last match ended.
_NUMBER = r"""\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)"""

#: Marks a number that is read as a string, to keep its digits: a control character, as JSON writes it and as read.
_NUMBER_MARK, _NUMBER_READ = "\\u0001", "\x01"


def json_object(line: Column) -> tuple[Column, Column]:
    """Whether ``line`` is exactly one JSON object, white space around it aside, and its values as text by key.

    A text is one value if it can stand both as a member of an object and as the only element of an array: whatever
    closes the one or adds to it breaks the other. Strings are decoded; numbers and booleans keep their characters;
    objects and arrays are JSON text again; null stays null.
    """
    body = strip_chars(line, "\\s")
    read = F.from_json(
        F.concat(F.lit('{"member":'), body, F.lit(',"elements":['), body, F.lit("]}")),
        "member struct<_: string>, elements array<struct<_: string>>, _malformed string",
        _JSON_OPTIONS,
    )
    one = body.startswith("{") & read["_malformed"].isNull() & (F.size(read["elements"]) == 1)
    marked = F.regexp_replace(body, F.lit("(?s)" + _NUMBER), F.lit('$1"' + _NUMBER_MARK.replace("\\", "\\\\") + '$2"'))
    values = F.from_json(marked, "map<string, string>", _JSON_OPTIONS)
    return F.coalesce(one, F.lit(False)), values


def json_value(values: Column, key: str) -> Column:
    """The text of one key's value as `json_object` gives it; null if the key is missing."""
    value = F.try_element_at(values, F.lit(key))
    digits = F.when(value.startswith(_NUMBER_READ), F.substring(value, 2, 2**31 - 1))
    nested = F.when(value.contains('"' + _NUMBER_MARK), F.regexp_replace(value, r'"\\u0001([^"]*+)"', "$1"))
    return F.coalesce(digits, nested, value)


def parse_json_lines(lines: DataFrame, fields: list[str]) -> DataFrame:
    """One column of text for each of ``fields``, and ``keys``: the names of all keys of the object, each once, sorted.

    Lines that are not exactly one object are set aside. Key names are case-sensitive.
    """
    is_object, values = json_object(F.col("line"))
    read = bind(lines.select("path", "line"), _object=is_object, _values=values)
    found = F.col("_values")
    return read.select(
        "path",
        "line",
        *(json_value(found, name).alias(name) for name in fields),
        F.array_sort(F.array_distinct(F.map_keys(found))).alias("keys"),
        _reason((is_blank(F.col("line")), SKIP_BLANK), (~F.col("_object"), "not one JSON object")).alias("reason"),
    )


def parse_feed(lines: DataFrame) -> DataFrame:
    """Profiles and posts from one JSON object per line; values kept as text.

    An object with the key ``user_id`` is a post, otherwise one with ``_id`` is a profile. Lines that are
    not exactly one object (junk, arrays, ``null``, truncated text) are rejected.
    """
    is_object, values = json_object(F.col("line"))
    read = bind(lines.select("path", "line"), _object=is_object, _values=values)
    found = F.col("_values")
    has = lambda key: F.col("_object") & F.map_contains_key(found, key)
    return bind(read, kind=F.when(has("user_id"), "post").when(has("_id"), "profile")).select(
        "path",
        "line",
        "kind",
        json_value(found, "_id").alias("id"),
        F.when(F.col("kind") == "post", json_value(found, "user_id")).alias("user_id"),
        F.when(F.col("kind") == "profile", json_value(found, "name")).alias("name"),
        json_value(found, "text").alias("text"),
        json_value(found, "created_at").alias("created_at"),
        _reason(
            (is_blank(F.col("line")), SKIP_BLANK),
            (F.col("kind").isNull(), "not one JSON object with _id or user_id"),
        ).alias("reason"),
    )


# -- friend lists ----------------------------------------------------------------------------------------


def parse_friend_lists(lines: DataFrame) -> DataFrame:
    """``person:friend,friend`` lines; keeps the friend list text (up to a second ``:``) as ``friends``."""
    line = F.col("line")
    colon = F.instr(line, ":")
    person = F.substring_index(line, ":", 1)
    rest = F.substring_index(F.expr("substr(line, instr(line, ':') + 1)"), ":", 1)
    return lines.select(
        "path", "line", person.alias("person"), rest.alias("friends")
    ).withColumn(
        "reason",
        _reason(
            (is_blank(line), SKIP_BLANK),
            (colon == 0, "no colon"),
            (F.col("person") == "", "no person before the colon"),
        ),
    )


def friend_edges(parsed: DataFrame) -> DataFrame:
    """One directed ``(person, friend)`` edge per non-empty comma-separated token, repeats kept."""
    return (
        accepted(parsed, "person", "friends")
        .select("person", F.explode(F.split("friends", ",")).alias("friend"))
        .where(F.col("friend") != "")
    )


# -- child-parent edges ----------------------------------------------------------------------------------


def parse_family(lines: DataFrame) -> DataFrame:
    """``child parent`` lines split on white space; header and blank lines are skipped."""
    split = bind(
        lines.select("path", "line"), _t=F.filter(F.split(F.col("line"), FIELD_SPACE + "+"), lambda t: t != "")
    )
    tokens = F.col("_t")
    return split.select(
        "path",
        "line",
        F.get(tokens, 0).alias("child"),
        F.get(tokens, 1).alias("parent"),
        F.size(tokens).alias("_n"),
    ).withColumn(
        "reason",
        _reason(
            (F.col("_n") == 0, SKIP_BLANK),
            (F.col("child") == "child", SKIP_HEADER),
            (F.col("_n") != 2, "not two names"),
        ),
    ).drop("_n")


# -- factory and address registry ------------------------------------------------------------------------


def parse_registry(lines: DataFrame) -> DataFrame:
    """Factory lines of ``f.txt`` and address lines of ``a.txt``; other files give no row.

    ``kind`` is ``factory`` or ``address``; ``id`` and ``name`` are kept exactly as written.
    """
    file = base_name("path")
    kind = F.when(file == "f.txt", F.lit("factory")).when(file == "a.txt", F.lit("address"))
    lines = bind(lines.select("path", "line"), _f=F.split(F.col("line"), "\t"))
    f = F.col("_f")
    first, second = F.get(f, 0), F.get(f, 1)
    is_factory = kind == "factory"
    header = F.when(is_factory, first == "factoryname").otherwise(first == "addressID")
    return (
        lines.select(
            "path",
            "line",
            kind.alias("kind"),
            F.when(is_factory, second).otherwise(first).alias("id"),
            F.when(is_factory, first).otherwise(second).alias("name"),
            F.size(f).alias("_n"),
            header.alias("_header"),
        )
        .where(F.col("kind").isNotNull())
        .withColumn(
            "reason",
            _reason(
                (F.col("_n") < 2, "fewer than 2 fields"),
                (F.col("_header"), SKIP_HEADER),
            ),
        )
        .drop("_n", "_header", "_f")
    )


# -- name score lines ------------------------------------------------------------------------------------


def parse_scores(lines: DataFrame) -> DataFrame:
    """``name score`` split on each single space; the score is an integer after trimming white space."""
    line = F.col("line")
    split = bind(lines.select("path", "line"), _f=F.split(line, " "))
    f = F.col("_f")
    name = F.get(f, 0)
    score = strict_long(strip_chars(F.get(f, 1), "\\s"), "+-")
    return bind(split, name=name, score=score).drop("_f").withColumn(
        "reason",
        _reason(
            (is_blank(line), SKIP_BLANK),
            (line == "name score", SKIP_HEADER),
            (F.col("name") == "", "empty name"),
            (F.col("score").isNull(), "score is not an integer"),
        ),
    )


# -- one number per line ---------------------------------------------------------------------------------

_EDGE_CHARS = "[\\s\\p{Cntrl}]"


def parse_numbers(lines: DataFrame) -> DataFrame:
    """One 64-bit integer per line after trimming white space and control characters."""
    trimmed = bind(lines.select("path", "line"), _text=strip_chars(F.col("line"), _EDGE_CHARS))
    return bind(trimmed, value=strict_long(F.col("_text"), "+-")).withColumn(
        "reason",
        _reason(
            (F.col("_text") == "", SKIP_BLANK),
            (F.col("value").isNull(), "not a 64-bit integer"),
        ),
    ).drop("_text")
