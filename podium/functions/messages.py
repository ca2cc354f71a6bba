"""Message encoding and decoding: rows to JSON bodies and back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from podium.functions.parsing import utc_timestamp_text

# The declared schema of a result message body.
RESULT_MESSAGE_SCHEMA = "athlete_id int, sport string, medal string, timestamp string"

# Columns of a message as read from a topic.
MESSAGE_COLUMNS = ("topic", "partition", "offset", "kafka_ts", "key", "value")

_INT32_MIN, _INT32_MAX = -(2**31), 2**31 - 1


def to_message_frame(df: DataFrame, key: Column | None = None) -> DataFrame:
    """One message per row: ``key`` (NULL by default) and a JSON ``value``.

    The body holds the row's non-NULL columns under their names, so an
    all-NULL row gives ``{}``; dates print as yyyy-MM-dd.
    """
    key_col = key if key is not None else F.lit(None).cast("string")
    cols = [F.col(f"`{c}`") for c in df.columns]
    return df.select(key_col.alias("key"), F.to_json(F.struct(*cols)).alias("value"))


def is_json_object(value: Column) -> Column:
    """True when the text is one complete JSON object."""
    # As the first of two array elements, a body with anything after its object gives another count.
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    alone = F.from_json(F.concat(F.lit("["), value, F.lit(",1]")), "array<string>", strict)
    return value.rlike(r"^[ \t\r\n]*\{") & F.coalesce(F.size(alone) == 2, F.lit(False))


def parse_result_messages(messages: DataFrame, keep: tuple[str, ...] = ("topic", "partition", "offset", "kafka_ts")) -> DataFrame:
    """Messages with their body parsed by the declared schema into athlete_id, sport, medal, timestamp.

    athlete_id is kept only for a JSON integer inside signed 32 bits; text
    members give their decoded text, or the JSON text of any other value.
    A body that is not one complete JSON object gives NULL in every field.
    ``timestamp_millis`` is the timestamp if it is a JSON integer.
    """
    value = F.col("value")
    read = F.struct(
        F.coalesce(is_json_object(value), F.lit(False)).alias("_ok"),
        F.from_json(value, "sport string, medal string, timestamp string").alias("_text"),
        F.from_json(value, "athlete_id long, timestamp long").alias("_long"),
    )
    # As a generated row the bodies are read once; in a projection each field would read them again.
    rows = messages.select(*keep, F.inline(F.array(read)))
    raw_id = F.col("_long.athlete_id")
    fields = {
        "athlete_id": F.when(raw_id.between(_INT32_MIN, _INT32_MAX), raw_id.cast("int")),
        **{c: F.col(f"_text.{c}") for c in ("sport", "medal", "timestamp")},
        "timestamp_millis": F.col("_long.timestamp"),
    }
    return rows.select(*keep, *(F.when(F.col("_ok"), field).alias(name) for name, field in fields.items()))


def event_time(timestamp_text: Column, timestamp_millis: Column) -> Column:
    """Event time: the text forms read as UTC, or a JSON integer as epoch milliseconds."""
    return F.coalesce(utc_timestamp_text(timestamp_text), F.timestamp_millis(timestamp_millis))


def decode_rows(messages: DataFrame, schema: StructType | str) -> DataFrame:
    """Restore typed rows from JSON bodies; absent members give NULL."""
    parsed = F.from_json(F.col("value"), schema).alias("row")
    return messages.select(parsed).select("row.*")
