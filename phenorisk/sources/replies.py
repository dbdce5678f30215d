"""Parse raw replies from the station and forecast services using explicit schemas.

A bad reply never fails a load: each one yields either its parsed content or a rejection ``reason``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    exists,
    explode,
    from_json,
    get,
    length,
    lit,
    map_keys,
    map_values,
    size,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from phenorisk.functions.dates import parse_forecast_date

# Field names come from the services. Leaf fields are read as strings so that one bad value does not affect the rest.
STATION_REPLY_SCHEMA = "struct<datos: array<struct<parametro: string, fecha: string, funcion_agregacion: string, valor: string>>>"
FORECAST_REPLY_SCHEMA = """array<struct<prediccion: struct<dia: array<struct<
    fecha: string,
    temperatura: struct<maxima: string, minima: string, dato: array<struct<value: string>>>,
    humedadRelativa: struct<maxima: string, minima: string, dato: array<struct<value: string>>>,
    probPrecipitacion: array<struct<value: string>>,
    viento: array<struct<velocidad: string>>
>>>>>"""

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def _sentinel_field_names(body: Column) -> list[Column]:
    """Derive two sentinel field names from the body's hash, so that they do not collide with its content."""
    return [
        concat(lit(prefix), xxhash64(body).cast("string"))
        for prefix in ("open", "close")
    ]


def _parse_in_envelope(body: Column, schema: str) -> Column:
    """Parse the body inside a JSON envelope so that trailing text, which Spark otherwise ignores, is a syntax error."""
    open_sentinel, close_sentinel = _sentinel_field_names(body)
    envelope = concat(
        lit('{"values":{"'),
        open_sentinel,
        lit('":['),
        body,
        lit('],"'),
        close_sentinel,
        lit('":null}}'),
    )
    return from_json(
        envelope,
        f"values map<string, array<{schema}>>, error string",
        _STRICT_JSON_OPTIONS,
    )


def _unwrap_envelope(envelope: Column) -> Column:
    return get(map_values(envelope["values"]), 0)


def _is_single_json_value(envelope: Column, body: Column) -> Column:
    """Check that the body parsed as exactly one JSON value.

    A body that closes the envelope early is detected by an extra or missing field.
    """
    is_intact = envelope["error"].isNull() & (
        map_keys(envelope["values"]) == array(*_sentinel_field_names(body))
    )
    return (is_intact & (size(_unwrap_envelope(envelope)) == 1)).eqNullSafe(True)


def _parse_leniently(text: Column, data_type: DataType) -> Column:
    """Parse JSON one level at a time, using null for schema mismatches. Duplicate keys keep the last value."""
    if isinstance(data_type, ArrayType):
        return transform(
            from_json(text, "array<string>"),
            lambda element: _parse_leniently(element, data_type.elementType),
        )
    if isinstance(data_type, StructType):

        def parse_fields(raw_fields: Column) -> Column:
            return struct(
                *(
                    _parse_leniently(raw_fields[field.name], field.dataType).alias(
                        field.name
                    )
                    for field in data_type
                )
            )

        raw_struct = from_json(
            text, ", ".join(f"{name} string" for name in data_type.names)
        )
        return transform(array(raw_struct), parse_fields)[0]
    return text


def _with_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column through a generator, so that predicate pushdown cannot duplicate the parsing in later filters."""
    return df.withColumn(name, explode(array(value)))


def _with_parsed_body(payloads: DataFrame, schema: str) -> DataFrame:
    """Add a ``parsed`` struct with a ``valid`` JSON flag and the parts of the ``document`` that match the schema.

    Nearly all bodies match and are parsed in one pass. Only the rest fall back to field-by-field parsing.
    """
    body, envelope = col("body"), col("_envelope")
    strict_result = struct(
        lit(True).alias("valid"), get(_unwrap_envelope(envelope), 0).alias("document")
    )
    # A variant distinguishes strings from nested values, but cannot be built from an object with duplicate keys.
    variant = try_parse_json(body)
    document = when(variant.isNotNull(), try_variant_get(variant, "$", schema))
    fallback_result = struct(
        exists(
            array(_parse_in_envelope(body, "string")),
            lambda raw_envelope: _is_single_json_value(raw_envelope, body),
        ).alias("valid"),
        document.otherwise(_parse_leniently(body, DataType.fromDDL(schema))).alias(
            "document"
        ),
    )
    envelope_df = _with_pushdown_barrier(
        payloads, "_envelope", _parse_in_envelope(body, schema)
    )
    return _with_pushdown_barrier(
        envelope_df,
        "parsed",
        when(_is_single_json_value(envelope, body), strict_result).otherwise(
            fallback_result
        ),
    )


def _parse_failure_reason(content: Column) -> Column:
    return (
        when(col("body").isNull() | ~col("body").rlike(r"\S"), "empty")
        .when(~col("parsed.valid"), "malformed")
        .when(content.isNull() | (size(content) == 0), "no_data")
    )


def _classify_payloads(
    payloads: DataFrame, schema: str, content: Column, reason: Column
) -> DataFrame:
    """Add a rejection ``reason``, keeping the parsed content of valid replies and the raw body of rejected ones."""
    is_valid = col("reason").isNull()
    return _with_pushdown_barrier(
        _with_parsed_body(payloads, schema), "reason", reason
    ).select(
        *(name for name in payloads.columns if name != "body"),
        "reason",
        when(is_valid, content).alias("content"),
        when(~is_valid, col("body")).alias("body"),
    )


def deduplicate_payloads(payloads: DataFrame) -> DataFrame:
    """Deduplicate by ``payload_id``. Redelivered payloads are identical to the original."""
    return payloads.dropDuplicates(["payload_id"])


def station_replies(payloads: DataFrame) -> DataFrame:
    """Parse each station payload into an array of readings in ``content``, or a rejection ``reason``."""
    readings = col("parsed.document.datos")
    return _classify_payloads(
        payloads, STATION_REPLY_SCHEMA, readings, _parse_failure_reason(readings)
    )


def forecast_replies(payloads: DataFrame) -> DataFrame:
    """Parse each forecast payload into an array of days in ``content``, or a rejection ``reason``.

    A forecast issue replaces an entire stored forecast, so it is rejected if any day has an unparseable date.
    """
    days = get("parsed.document", 0)["prediccion"]["dia"]
    has_invalid_date = exists(
        days, lambda day: parse_forecast_date(day["fecha"]).isNull()
    )
    return _classify_payloads(
        payloads,
        FORECAST_REPLY_SCHEMA,
        days,
        _parse_failure_reason(days).when(has_invalid_date, "bad_date"),
    )


PARSERS = {"weather": station_replies, "forecast": forecast_replies}
SOURCE_ID_COLUMNS = {"weather": "station_id", "forecast": "municipality_id"}


def get_rejected_replies(replies: DataFrame, feed: str) -> DataFrame:
    """Return the rejected replies of the ``weather`` or ``forecast`` feed, with their raw bodies."""
    return replies.filter(col("reason").isNotNull()).select(
        lit(feed).alias("feed"),
        "payload_id",
        col(SOURCE_ID_COLUMNS[feed]).alias("source_id"),
        "fetched_at",
        "reason",
        length("body").alias("body_chars"),
        "body",
    )
