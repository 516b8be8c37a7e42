"""Stream valid messages to the landing table and invalid ones to the dead-letter table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType, StructField, StructType

from skyledger.functions.clock import timestamp_literal
from skyledger.ingest.messages import parse_added_field, decode_messages
from skyledger.schemas import (
    DEAD_LETTER,
    LANDED_OBSERVATION,
    MESSAGE_ID,
    MESSAGE_READING,
)
from skyledger.sources.tables import Table
from skyledger.streaming.runs import DuplicateFilter, StreamRunner, cached


def start_landing(
    messages_df: DataFrame,
    landing_table: Table,
    dead_letter_table: Table,
    runner: StreamRunner,
) -> StreamingQuery:
    """Write each message to exactly one of the two tables, with its ingestion timestamp.

    The stream has no state or watermark: replayed readings are years old and must not be dropped.
    """
    landing_table.create(LANDED_OBSERVATION)
    dead_letter_table.create(DEAD_LETTER)
    duplicate_filter = DuplicateFilter([landing_table, dead_letter_table], runner)

    is_valid = F.isnull("error_text")
    decoded_df = decode_messages(messages_df).select(
        *MESSAGE_ID,
        *MESSAGE_READING.names,
        *get_added_fields(landing_table),
        "error_text",
        F.when(~is_valid, F.coalesce("msg_value", F.lit(""))).alias("raw_message"),
    )

    def write_batch(batch_df: DataFrame) -> None:
        with cached(batch_df):
            ingested_df = duplicate_filter(batch_df).withColumn(
                "ingested_at", timestamp_literal(runner.clock())
            )
            landing_table.append(ingested_df.filter(is_valid))
            dead_letter_table.append(ingested_df.filter(~is_valid))

    return runner.start(decoded_df, write_batch)


def get_added_fields(landing_table: Table) -> list[Column]:
    """Return the columns added by schema evolution, parsed from ``msg_value``."""
    definition = landing_table.definition()
    return [
        parse_added_field(definition.schema[name], default).alias(name)
        for name, default in definition.defaults.items()
    ]


def add_message_field(
    landing_table: Table, column: str, data_type: DataType, default: object
) -> None:
    """Ingest a new message field once the stream next starts. Existing rows are not rewritten.

    Columns map to camelCase fields, e.g. ``quality_flag`` is populated from ``qualityFlag``.
    """
    schema = landing_table.create(LANDED_OBSERVATION).schema
    fields = {field.name: field for field in schema} | {
        column: StructField(column, data_type)
    }
    landing_table.evolve(StructType(list(fields.values())), {column: default})
