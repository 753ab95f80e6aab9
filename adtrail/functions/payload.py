"""Reading the order event's JSON payload.

The payload is schema-on-read text. One ``from_json`` with an all-string struct pulls
every key the audit needs in a single parse; keys containing ``::`` are top-level keys,
not paths. Text that is not a complete JSON object is detected so the row can be
quarantined instead of silently yielding NULL fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtrail.functions.columns import col_

# Payload keys the audit reads, mapped to the column each becomes.
PAYLOAD_KEYS = {
    "af_order_id": "af_order_id",
    "af_currency": "af_currency",
    "event::country": "event_country",
    "profile::countryselected": "profile_country",
    "time::local": "time_local_text",
}

_CORRUPT = "_corrupt_payload"

PAYLOAD_SCHEMA = T.StructType(
    [T.StructField(key, T.StringType()) for key in PAYLOAD_KEYS] + [T.StructField(_CORRUPT, T.StringType())]
)

_JSON_OPTIONS = {"columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false", "mode": "PERMISSIVE"}

REASON_PAYLOAD = "payload"
REASON_LOCAL_TIME = "local_time"


def parse_payload(payload) -> Column:
    """Struct of the payload's keys as text (numbers keep their digits, JSON null is NULL).

    A repeated key keeps its last value. NULL for NULL, empty or blank text.
    """
    return F.from_json(col_(payload), PAYLOAD_SCHEMA, _JSON_OPTIONS)


def with_payload(events: DataFrame, name: str) -> DataFrame:
    """Events with their parsed payload as one more column, parsed once for each event.

    A filter on a computed column repeats the computation for each use of the column. What a
    generator gives isn't computed again.
    """
    return events.select("*", F.explode(F.array(parse_payload("event_value"))).alias(name))


def payload_field(parsed, key: str) -> Column:
    return col_(parsed).getField(key)


# Outer white space ignored around a payload: space, tab, line feed, carriage return.
WHITE_SPACE = " \t\n\r"


def is_json_object_text(payload, parsed) -> Column:
    """True when the payload text, without outer white space, is one complete JSON object."""
    text, white = col_(payload), F.lit(WHITE_SPACE)
    return (
        F.ltrim(text, white).startswith("{")
        & F.rtrim(text, white).endswith("}")
        & col_(parsed).isNotNull()
        & col_(parsed).getField(_CORRUPT).isNull()
        # The parser stops at the object's end; as a list, text after it makes a second item or an error.
        & (F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))), F.lit(0)) == 1)
    )


def payload_is_readable(payload, parsed) -> Column:
    """NULL payloads count as readable (all fields NULL); other text must be a JSON object."""
    return col_(payload).isNull() | is_json_object_text(payload, parsed)


def local_time(text) -> Column:
    """Device local wall-clock time. Accepts a 'T' separator; a trailing UTC offset is ignored.

    NULL when the text is NULL or cannot be read as a timestamp.
    """
    return _try_ntz(col_(text))


def _try_ntz(text: Column) -> Column:
    return text.try_cast(T.TimestampNTZType())


def quarantine_reason(payload, parsed) -> Column:
    """'payload' for unreadable payload text, 'local_time' for an unreadable time::local, else NULL."""
    tl_text = payload_field(parsed, "time::local")
    return (
        F.when(~payload_is_readable(payload, parsed), F.lit(REASON_PAYLOAD))
        .when(tl_text.isNotNull() & _try_ntz(tl_text).isNull(), F.lit(REASON_LOCAL_TIME))
    )
