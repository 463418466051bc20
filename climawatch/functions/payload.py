"""Column expressions that decode message payloads.

All parsing stays inside Spark's JSON reader and casts, so decoding runs in
the JVM with whole-stage code generation and never raises on bad input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from climawatch import settings


def as_text(col: Column | str) -> Column:
    """Bytes read as UTF-8 text; null stays null and empty stays empty."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


# Reader options that accept standard JSON only: a bare NaN or Infinity token
# or single-quoted names make the whole payload malformed.
STRICT_JSON = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


# Decimal digits with an optional sign, fraction and exponent; a cast alone would also take "12.5d".
PLAIN_NUMBER = r"^\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$"


def marked_payload(text: Column) -> Column:
    """Parse the text once, as the first element of an array whose second element is a known one.

    Text after an object, a second object, single quotes, raw control characters, a bare NaN,
    scalars and cut-short text all spoil that array; see ``sole_object``.
    """
    return F.from_json(F.concat(F.lit("["), text, F.lit(',{"_end":1}]')),
                       f"array<struct<{settings.READING_PAYLOAD_DDL}, _end int>>", STRICT_JSON)


def sole_object(marked: Column) -> Column:
    """The four reading fields as a struct; null unless the text was exactly one JSON object.

    Spark's reader keeps the neighbours of a mistyped field: an integer field holding 28.5,
    "28", 2e1 or a value beyond 32 bits reads as null while the other fields survive. The
    epoch is kept as text for ``epoch_seconds``.
    """
    return F.when((F.size(marked) == 2) & F.get(marked, F.lit(1))["_end"].isNotNull(), F.get(marked, F.lit(0)))


def reading_payload(text: Column) -> Column:
    """The fields of a payload text, all in one expression."""
    return sole_object(marked_payload(text))


def is_json_object(text: Column) -> Column:
    """True when ``text`` is exactly one complete JSON object."""
    return reading_payload(text).isNotNull()


def reported_location(text: Column) -> Column:
    """The text in the payload's ``location`` field, null if that is missing, blank or no text.

    White space at the ends is dropped, and each run of it inside becomes one blank.
    """
    found = F.try_variant_get(F.try_parse_json(text), "$.location", "variant")
    named = F.when(F.schema_of_variant(found) == "STRING", F.try_variant_get(found, "$", "string"))
    return F.nullif(F.trim(F.regexp_replace(named, r"[ \t\r\n]+", " ")), F.lit(""))


def epoch_seconds(epoch_text: Column) -> Column:
    """The epoch as a double; null unless it is a finite number."""
    d = F.when(epoch_text.rlike(PLAIN_NUMBER), epoch_text.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) < F.lit(float("inf"))), d)


def epoch_whole_second(epoch_text: Column) -> Column:
    """The epoch truncated toward zero to a whole second, as a long.

    Text is read as a decimal, so a quoted epoch such as "1780272012.999999"
    is cut exactly rather than rounded through a double.
    """
    plain = F.when(epoch_text.rlike(PLAIN_NUMBER), epoch_text)
    return plain.try_cast("decimal(38,18)").try_cast("bigint")


def event_time(epoch_text: Column) -> Column:
    """UTC instant of the truncated epoch; null outside years 1 to 9999."""
    secs = epoch_whole_second(epoch_text)
    valid = secs.between(settings.MIN_EPOCH_SECOND, settings.MAX_EPOCH_SECOND)
    return F.when(valid, F.timestamp_seconds(secs))


def utc_floor(col: Column | str, unit_seconds: int) -> Column:
    """An instant cut down to a whole ``unit_seconds`` since the epoch (UTC minutes, hours).

    Unlike ``date_trunc`` the result does not depend on the session time zone.
    """
    c = F.col(col) if isinstance(col, str) else col
    micros = F.unix_micros(c)
    unit = F.lit(unit_seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, unit))
