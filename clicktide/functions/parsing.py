"""Parse and validate raw JSON click messages and ledger export lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    md5,
    regexp_replace,
    schema_of_variant,
    size,
    split,
    when,
)

from clicktide.functions.clock import MAX_TIMESTAMP_MS

OK = "ok"
# The field names of each ledger export, in column order.
LEDGER_FIELDS = {
    "orders": ("order_id", "channel", "ts_ms"),
    "payments": ("order_id", "channel", "status", "ts_ms"),
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def parse_click_messages(messages: DataFrame) -> DataFrame:
    """Validate each `payload`, adding a `verdict` and, if it is 'ok', `user_name`, `url` and `ts_ms`.

    A payload is 'malformed' unless it is exactly one JSON object. It has a 'bad_field' if `name` or
    `url` is neither a string nor null, or `timeStamp` is neither null nor a plain integer in the
    valid timestamp range. A missing timestamp defaults to `received_ms`.
    """
    schema = "name variant, url variant, timeStamp variant, unreadable string"
    fields = col("_fields")

    def has_type(name: str, expected: str) -> Column:
        return fields[name].isNull() | schema_of_variant(fields[name]).isin(
            expected, "VOID"
        )

    timestamp_ms = fields["timeStamp"].try_cast("bigint")
    fields_are_valid = (
        fields["unreadable"].isNull()
        & has_type("name", "STRING")
        & has_type("url", "STRING")
        & has_type("timeStamp", "BIGINT")
        & (timestamp_ms.isNull() | timestamp_ms.between(0, MAX_TIMESTAMP_MS))
    )
    validation_status = (
        when(~_is_single_json_object(col("payload")), "malformed")
        .when(fields_are_valid, OK)
        .otherwise("bad_field")
    )
    output_columns = {
        "user_name": fields["name"].cast("string"),
        "url": fields["url"].cast("string"),
        "ts_ms": coalesce(timestamp_ms, "received_ms"),
    }
    return (
        messages.withColumn(
            "_fields", from_json("payload", schema, _STRICT_JSON_OPTIONS)
        )
        .withColumn("verdict", validation_status)
        .withColumns(
            {name: when(col("verdict") == OK, v) for name, v in output_columns.items()}
        )
        .drop("_fields")
    )


def _is_single_json_object(text: Column) -> Column:
    """Check that `text` is exactly one JSON object, with no trailing content.

    Spark's parser ignores anything after the first JSON value, so the text is wrapped in an array
    that ends with a sentinel: the text's own digest, which the text cannot contain. If the digest
    parses as the second of two elements, the text was exactly one value.
    """
    digest = md5(text)
    json_array = concat(lit("["), text, lit(',"'), digest, lit('"]'))
    trailing_elements = F.slice(
        from_json(json_array, "array<string>", _STRICT_JSON_OPTIONS), 2, 2
    )
    return coalesce(
        text.rlike(r"\A\s*\{") & (trailing_elements == array(digest)), lit(False)
    )


def parse_ledger_lines(lines: DataFrame) -> DataFrame:
    """Validate each `line` for its `feed`, adding a `verdict` and, if it is 'ok', the parsed fields.

    An invalid line gets the first of 'blank', 'bad_shape', 'no_order_id' and 'bad_time' that applies.
    Fields are never quoted and are not trimmed; empty ones become null.
    """
    text, fields = col("_text"), col("_fields")
    tokenized = lines.withColumn(
        "_text", regexp_replace("line", r"\r\z", "")
    ).withColumn("_fields", split(text, ","))

    def select_by_feed(values: dict[str, Column]) -> Column:
        return coalesce(
            *[when(col("feed") == feed, value) for feed, value in values.items()]
        )

    def get_field(name: str) -> Column:
        schemas = {
            feed: names for feed, names in LEDGER_FIELDS.items() if name in names
        }
        return select_by_feed(
            {feed: get(fields, names.index(name)) for feed, names in schemas.items()}
        )

    expected_field_count = select_by_feed(
        {feed: lit(len(names)) for feed, names in LEDGER_FIELDS.items()}
    )
    validation_status = (
        when(text.isNull() | (text == ""), "blank")
        .when(~size(fields).eqNullSafe(expected_field_count), "bad_shape")
        .when(get_field("order_id") == "", "no_order_id")
        .when(~get_field("ts_ms").rlike(r"\A[0-9]{1,14}\z"), "bad_time")
        .otherwise(OK)
    )
    output_columns = {
        name: when((col("verdict") == OK) & (get_field(name) != ""), get_field(name))
        for name in LEDGER_FIELDS["payments"]
    }
    parsed = tokenized.withColumn("verdict", validation_status).withColumns(
        output_columns
    )
    return parsed.withColumn("ts_ms", col("ts_ms").cast("bigint")).drop(
        "_text", "_fields"
    )
