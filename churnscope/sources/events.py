"""Validating landed lines and parsing them into events.

An *event* is a landed line whose text, after trimming white space, is one
JSON object. Blank lines are skipped; any other line is quarantined. Events
keep their ``source_file`` and ``line_no`` so every later row can be traced to
its line, and so that reruns and re-splits of files give identical results.

Fields are read as text: a JSON string's value unchanged, a number's decimal
text, an object's JSON text, and NULL for JSON null or an absent field. The
JSON is parsed once per line with one ``from_json`` call.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.functions.evaluation import computed_once
from churnscope.functions.timefmt import utc_time, wall_time
from churnscope.sources.lines import LINE_COLUMNS

# Top-level fields the analyses read, all as text.
EVENT_FIELDS = ("log_type", "date", "account", "level", "plan",
                "firstname", "lastname", "address", "details")
# The event types the bronze tables split the log into.
SIGN_UP, LOGIN, PLAN_CHANGE = "SIGN_UP", "LOGIN", "PLAN_CHANGE"
EVENT_TYPES = (SIGN_UP, LOGIN, PLAN_CHANGE)

EVENT_SCHEMA = ", ".join(f"`{name}`: string" for name in EVENT_FIELDS)

BLANK, NOT_JSON = "blank", "not_json"
# Strict JSON: the parser would otherwise take single quotes and NaN.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Follows each line when it is parsed, to prove that the parser got to its end.
END_OF_LINE = "<end of line>"

DETAILS_NAME = '"details"'
DETAILS_OBJECT = r'"details"\s*:\s*\{'
# The text of a details object as written, with objects inside it one level deep.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_FLAT_OBJECT = r'\{[^{}"]*+(?:' + _STRING + r'[^{}"]*+)*+\}'
DETAILS_TEXT = r'"details"\s*:\s*(\{[^{}"]*+(?:(?:' + _STRING + "|" + _FLAT_OBJECT + r')[^{}"]*+)*+\})'


# The white space that Java's \s matches: space, tab, newline, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(raw: Column | str = "raw") -> Column:
    """True for an empty or white-space-only line."""
    return F.btrim(_c(raw), F.lit(WHITE_SPACE)) == ""


def ends_with_brace(raw: Column | str = "raw") -> Column:
    """True when the line's last non-blank character closes an object."""
    return F.endswith(F.rtrim(_c(raw), F.lit(WHITE_SPACE)), F.lit("}"))


def one_object(raw: Column | str, schema: str) -> Column:
    """An array that holds the line's object and an end mark, if the line is exactly one JSON object.

    The line becomes the first item of a JSON array, so text after the object,
    a second object or an unfinished one breaks the array or changes its size.
    A line that closes the array itself hides the end mark. ``schema`` is a
    struct with a text field ``log_type``, which holds the mark.
    """
    return F.from_json(F.concat(F.lit("["), _c(raw), F.lit(f',{{"log_type":"{END_OF_LINE}"}}]')), f"array<{schema}>", JSON_OPTIONS)


def _problem(raw: Column, items: Column) -> Column:
    is_object = ((F.size(items) == 2) & F.get(items, F.lit(0)).isNotNull() & ends_with_brace(raw)
                 & (F.get(items, F.lit(1))["log_type"] == END_OF_LINE))
    return F.when(is_blank(raw), F.lit(BLANK)).when(~F.coalesce(is_object, F.lit(False)), F.lit(NOT_JSON))


def line_problem(raw: Column | str = "raw") -> Column:
    """'blank', 'not_json', or NULL for a line holding exactly one JSON object."""
    return _problem(_c(raw), one_object(raw, "struct<log_type: string>"))


def _details_repeated(raw: Column) -> Column:
    """True when the line names ``details`` more than once, so that the first may not be the top-level one."""
    around = F.length(F.substring_index(raw, DETAILS_NAME, 1)) + F.length(F.substring_index(raw, DETAILS_NAME, -1))
    return around + len(DETAILS_NAME) != F.length(raw)


def details_is_object(raw: Column | str, parsed: Column) -> Column:
    """True when the top-level ``details`` is an object, given its parsed text."""
    r = _c(raw)
    found = F.try_variant_get(F.try_parse_json(r), "$.details", "variant")
    # Only a line that repeats a key at one level has no variant.
    kind = F.coalesce(F.schema_of_variant(found).startswith("OBJECT"), F.lit(True))
    braced = F.coalesce(parsed.startswith("{"), F.lit(False)) & r.rlike(DETAILS_OBJECT)
    return F.when(braced & _details_repeated(r), kind).otherwise(braced)


def details_text(raw: Column | str, parsed: Column) -> Column:
    """The text of the top-level ``details``: an object as written, anything else as parsed.

    Where the line names ``details`` several times, the written object is the
    last one that parses to the same text. An object with objects more than one
    level inside it comes without the white space between its parts.
    """
    r = _c(raw)
    only = F.nullif(F.regexp_extract(r, DETAILS_TEXT, 1), F.lit(""))
    same = F.filter(F.regexp_extract_all(r, F.lit(DETAILS_TEXT), F.lit(1)), lambda text: F.from_json(
        F.concat(F.lit('{"details":'), text, F.lit("}")), "details string")["details"] == parsed)
    written = F.when(_details_repeated(r), F.try_element_at(same, F.lit(-1))).otherwise(only)
    return F.when(details_is_object(r, parsed), F.coalesce(written, parsed)).otherwise(parsed)


def checked_lines(lines: DataFrame, schema: str = "log_type: string") -> DataFrame:
    """Every line with its ``problem`` and, for an event, the ``fields`` named by ``schema`` as text, from one parse.

    ``schema`` includes ``log_type``.
    """
    parsed = computed_once(lines, items=one_object("raw", f"struct<{schema}>"))
    return parsed.withColumns({"problem": _problem(F.col("raw"), F.col("items")), "fields": F.get("items", F.lit(0))}).drop("items")


def parse_lines(lines: DataFrame, *kept: str) -> DataFrame:
    """Every line with its problem (NULL for an event), its fields as text and the ``kept`` columns.

    One ``from_json`` call both validates the line and extracts the fields. It
    is evaluated once per line, however the result is filtered.
    """
    parsed = computed_once(lines.select(*LINE_COLUMNS, *kept), items=one_object("raw", f"struct<{EVENT_SCHEMA}>"))
    f = F.get("items", F.lit(0))
    fields = {name: f[name] for name in EVENT_FIELDS}
    is_object = details_is_object("raw", fields["details"])
    fields["details"] = details_text("raw", fields["details"])
    return (parsed.select(*LINE_COLUMNS, *kept, _problem(F.col("raw"), F.col("items")).alias("problem"),
                          *[field.alias(name) for name, field in fields.items()],
                          is_object.alias("details_is_object"))
            .withColumn("wall", wall_time("date"))
            .withColumn("utc", utc_time("date")))


def ingest(lines: DataFrame) -> DataFrame:
    """The events of a lines frame: every line holding one JSON object, unchanged."""
    return checked_lines(lines).where(F.col("problem").isNull()).select(*LINE_COLUMNS)


def quarantine(lines: DataFrame) -> DataFrame:
    """Lines that are neither blank nor one JSON object, with their reason."""
    return (checked_lines(lines).where(F.col("problem") == NOT_JSON)
            .select(*LINE_COLUMNS, F.col("problem").alias("reason")))


def parse_events(events: DataFrame) -> DataFrame:
    """Events (already validated lines) with their fields as text and both time readings."""
    return parse_lines(events).drop("problem")


def plan_details(details: Column | str = "details", is_object: Column | str = "details_is_object") -> Column:
    """The ``details`` object of a plan change; NULL when it is not an object."""
    return F.when(_c(is_object), F.from_json(_c(details), "change_date string, `from` string, `to` string"))


def event_fields(lines: DataFrame) -> DataFrame:
    """The events of a lines frame with every top-level field in the map ``texts``, validated and read in one parse."""
    parsed = computed_once(lines, items=one_object("raw", "map<string,string>"))
    return parsed.where(_problem(F.col("raw"), F.col("items")).isNull()).withColumn("texts", F.get("items", F.lit(0))).drop("items")
