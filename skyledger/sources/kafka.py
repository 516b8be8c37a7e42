"""Kafka source and sink for the message log. Requires the ``spark-sql-kafka-0-10`` package."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_PARTITIONS = 12

_BATCH_MESSAGES_PER_CORE = 500_000


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the message log schema."""
    return records_df.select(
        F.col("offset").alias("topic_offset"),
        F.col("partition").cast("long").alias("topic_partition"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("produced_at"),
    )


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert encoded messages to Spark's Kafka sink schema. The broker assigns the offsets."""
    return messages_df.select(
        F.col("msg_key").alias("key"),
        F.col("msg_value").alias("value"),
        F.col("topic_partition").cast("int").alias("partition"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. ``servers`` is a comma-separated list of ``host:port`` bootstrap servers."""

    servers: str
    name: str
    partitions: int = TOPIC_PARTITIONS

    def end_offsets(self, spark: SparkSession) -> dict[int, int]:
        """Return the next offset to be written in each partition, without consuming messages."""
        kafka = spark._jvm.org.apache.kafka
        deserializer = kafka.common.serialization.ByteArrayDeserializer()
        settings = {"bootstrap.servers": self.servers}
        consumer = kafka.clients.consumer.KafkaConsumer(
            settings, deserializer, deserializer
        )
        try:
            partition_ids = [
                info.partition() for info in consumer.partitionsFor(self.name)
            ]
            offsets = consumer.endOffsets(
                [kafka.common.TopicPartition(self.name, p) for p in partition_ids]
            )
            return {tp.partition(): offset for tp, offset in offsets.items()}
        finally:
            consumer.close()

    def stream(
        self, spark: SparkSession, messages_per_batch: int | None = None
    ) -> DataFrame:
        """Stream the topic from the earliest offset, or resume from the query's checkpoint."""
        cores = spark.sparkContext.defaultParallelism
        return from_kafka_records(
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", self.servers)
            .option("subscribe", self.name)
            .option("startingOffsets", "earliest")
            .option(
                "maxOffsetsPerTrigger",
                messages_per_batch or cores * _BATCH_MESSAGES_PER_CORE,
            )
            # Let Spark split the backlog of a hot topic partition across multiple tasks.
            .option("minPartitions", cores)
            .load()
        )

    def send(self, messages_df: DataFrame) -> None:
        """Publish encoded messages at least once. Ordering is only preserved within a task."""
        (
            to_kafka_records(messages_df)
            .write.format("kafka")
            .option("kafka.bootstrap.servers", self.servers)
            .option("kafka.compression.type", "lz4")
            .option("topic", self.name)
            .save()
        )
