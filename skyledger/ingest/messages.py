"""Message serialization: one 16-field JSON object per reading, keyed by station and date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DateType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from skyledger.ingest.normalize import or_default
from skyledger.schemas import MEASURES, MESSAGE_READING, OBSERVATION

_FIELD_NAME_OVERRIDES = {"station_id": "station_id", "obs_date": "date"}

# By default, Spark's parser accepts many date formats and reads 128..255 as negative bytes.
# Parse these types as wider ones and validate them afterwards.
_PARSE_TYPE_OVERRIDES = {DateType(): StringType(), ByteType(): IntegerType()}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_unparsed",
}
_JSON_START_CHARS = tuple('{["-0123456789')
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DAY_FIRST_DATE_PATTERN = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z"
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_JSON_TYPE_BY_FIRST_CHAR = {
    "s": "string",
    "n": "null",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def field_name(column: str) -> str:
    """Return the JSON field name for a column, such as ``tempMax`` for ``temp_max``."""
    first, *rest = column.split("_")
    return _FIELD_NAME_OVERRIDES.get(column, first + "".join(map(str.capitalize, rest)))


def message_key() -> Column:
    """Build the station and date key shared by a reading's duplicates and corrections."""
    return F.concat_ws("|", "station_id", F.col("obs_date").cast("string"))


def encode_messages(
    readings: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Serialize validated readings to ``msg_key`` and ``msg_value``, keeping ``extra_columns``."""
    fields = (
        F.col(column).alias(field_name(column)) for column in MESSAGE_READING.names
    )
    value = F.to_json(F.struct(*fields))
    return readings.select(
        message_key().alias("msg_key"), value.alias("msg_value"), *extra_columns
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the payload fields as columns, using the publisher's types and without validation."""
    fields = [OBSERVATION[f.name] if f.name in MEASURES else f for f in MESSAGE_READING]
    schema = StructType(
        [StructField(field_name(field.name), field.dataType) for field in fields]
    )
    return messages.withColumn("_body", F.from_json("msg_value", schema)).select(
        *messages.columns,
        *(F.col("_body")[field_name(field.name)].alias(field.name) for field in fields),
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add the decoded reading columns and ``error_text``, which is null for valid messages.

    A valid message is exactly one JSON object with a valid ``yyyy-MM-dd`` date, whose other known
    fields are missing, null or match their column type. Missing and null fields default to 0 or ''.
    """
    body = F.get("_objects", 0)
    values, field_errors = [], []
    for field in MESSAGE_READING:
        name = field_name(field.name)
        value = _cast_field_or_null(body, field)
        values.append(or_default(value, field.dataType).alias(field.name))
        if field.dataType == DateType():
            field_errors.append(
                F.when(value.isNull(), f"{name} is not a day written as yyyy-MM-dd")
            )
        elif field.dataType in (StringType(), ByteType()):
            cast_failed = body[name].isNotNull() & value.isNull()
            field_errors.append(
                F.when(
                    cast_failed, f"{name} does not fit {field.dataType.simpleString()}"
                )
            )

    is_single_object = F.col("_closed") & (F.size("_objects") == 1) & body.isNotNull()
    # Only a message containing a closing bracket can escape the envelope.
    is_single_object &= ~F.col("msg_value").contains("]") | is_single_json_object(
        "msg_value"
    )
    error = F.coalesce(
        F.when(
            F.coalesce(F.trim("msg_value"), F.lit("")) == "", "the message is empty"
        ),
        F.when(
            ~is_single_object.eqNullSafe(True), "the message is not one JSON object"
        ),
        F.when(
            F.col("_unparsed").isNotNull(),
            "a number has the wrong type or is too large",
        ),
        *field_errors,
    )
    # Parse inside a generator to stop Catalyst from re-parsing in every downstream filter.
    parsed = messages.select("*", F.inline(F.array(_parse_with_envelope())))
    return parsed.select(*messages.columns, *values, error.alias("error_text"))


def decode_valid_readings(messages: DataFrame) -> DataFrame:
    """Decode messages and keep only those that pass validation."""
    return decode_messages(messages).filter(F.isnull("error_text")).drop("error_text")


def decode_readings_leniently(messages: DataFrame) -> DataFrame:
    """Decode messages with relaxed validation, dropping those that still cannot be decoded.

    Dates may also use ``dd/MM/yyyy``, and any other field that does not match its column type
    is treated as missing.
    """
    body = F.col("_body")
    iso_date = F.regexp_replace(body["date"], _DAY_FIRST_DATE_PATTERN, "$3-$2-$1")
    values = {
        field.name: or_default(_cast_field_or_null(body, field), field.dataType)
        for field in MESSAGE_READING
    }
    values["obs_date"] = _cast_field_or_null(
        body.withField("date", iso_date), MESSAGE_READING["obs_date"]
    )
    parsed = F.from_json(
        "msg_value", _build_parser_schema(MESSAGE_READING.fields), _STRICT_JSON_OPTIONS
    )
    return (
        messages.filter(is_single_json_object("msg_value"))
        .withColumn("_body", F.explode(F.array(parsed)))
        .withColumns(values)
        .filter(F.col("obs_date").isNotNull())
        .drop("_body")
    )


def is_single_json_object(column: str) -> Column:
    """Check whether a column contains exactly one JSON object, ignoring surrounding whitespace.

    Spark ignores trailing content after a top-level value, so the input is parsed as the first of
    two array elements. The second is a sentinel holding the input's hash, so it cannot be forged.
    """
    sentinel = F.xxhash64(column).cast("string")
    wrapped = F.concat(F.lit("["), column, F.lit(',{"_seal":'), sentinel, F.lit("}]"))
    parsed = F.from_json(wrapped, "array<struct<_seal string>>", _STRICT_JSON_OPTIONS)
    return F.exists(
        F.array(parsed),
        lambda items: F.get(items, 0).isNotNull()
        & F.get(items, 1)["_seal"].eqNullSafe(sentinel),
    )


def infer_json_types(column: str) -> Column:
    """Return ``field_name`` and ``json_type`` for each top-level field of a JSON object.

    Duplicate keys are reported once, using their last value.
    """
    # Spark parses every value as a string, so prefix JSON strings to distinguish "1" from 1.
    prefixed = F.regexp_replace(column, _JSON_STRING_PATTERN, '"s$1"')
    fields = F.from_json(prefixed, "map<string, string>", _STRICT_JSON_OPTIONS)

    def describe_field(entry: Column) -> Column:
        first_char = F.substring(F.coalesce(entry.value, F.lit("null")), 1, 1)
        type_cases = (
            F.when(first_char == char, json_type)
            for char, json_type in _JSON_TYPE_BY_FIRST_CHAR.items()
        )
        name = F.substr(entry.key, F.lit(2)).alias("field_name")
        return F.struct(
            name, F.coalesce(*type_cases, F.lit("number")).alias("json_type")
        )

    def deduplicate_keys(reversed_entries: Column) -> Column:
        names = reversed_entries.key
        first_positions = F.transform(
            F.array_distinct(names), lambda name: F.array_position(names, name)
        )
        deduplicated = F.transform(
            first_positions, lambda pos: F.element_at(reversed_entries, pos.cast("int"))
        )
        has_duplicates = F.size(F.array_distinct(names)) < F.size(names)
        return F.when(has_duplicates, deduplicated).otherwise(reversed_entries)

    entries = F.transform(F.array(F.reverse(F.map_entries(fields))), deduplicate_keys)[
        0
    ]
    return F.transform(entries, describe_field)


def parse_added_field(field: StructField, default: object) -> Column:
    """Parse a field added by schema evolution, using ``default`` if it is missing or invalid."""
    body = F.from_json("msg_value", _build_parser_schema([field]), _STRICT_JSON_OPTIONS)
    return F.coalesce(
        _cast_field_or_null(body, field), F.lit(default).cast(field.dataType)
    )


def _build_parser_schema(fields: Sequence[StructField]) -> StructType:
    parse_types = {
        field.name: _PARSE_TYPE_OVERRIDES.get(field.dataType, field.dataType)
        for field in fields
    }
    return StructType(
        [
            StructField(field_name(name), data_type)
            for name, data_type in parse_types.items()
        ]
    )


def _parse_with_envelope() -> Column:
    """Parse the message inside an envelope to detect trailing content, which Spark would ignore."""
    envelope = F.concat(F.lit('{"_objects":['), "msg_value", F.lit('],"_closed":true}'))
    schema = (
        StructType()
        .add("_objects", ArrayType(_build_parser_schema(MESSAGE_READING.fields)))
        .add("_closed", "boolean")
        .add("_unparsed", "string")
    )
    return F.from_json(envelope, schema, _STRICT_JSON_OPTIONS)


def _cast_field_or_null(body: Column, field: StructField) -> Column:
    """Cast a field of the parsed ``body`` to its column type, returning null if it is invalid."""
    name = field_name(field.name)
    parsed = body[name]
    if field.dataType == StringType():
        return F.when(_was_json_string(parsed, name), parsed)
    if field.dataType == DateType():
        return F.when(parsed.rlike(_ISO_DATE_PATTERN), parsed.try_cast(DateType()))
    return parsed.try_cast(field.dataType)


def _was_json_string(value: Column, name: str) -> Column:
    """Check whether a field was a string in the original JSON.

    Spark coerces any JSON value to a string, so the rare ambiguous value is re-parsed as a variant.
    """
    is_ambiguous = F.substring(value, 1, 1).isin(*_JSON_START_CHARS) | value.isin(
        "true", "false"
    )
    variant = F.from_json(
        "msg_value", StructType().add(name, VariantType()), _STRICT_JSON_OPTIONS
    )[name]
    return F.when(is_ambiguous, F.schema_of_variant(variant) == "STRING").otherwise(
        True
    )
