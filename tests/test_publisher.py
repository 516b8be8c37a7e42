"""Tests for message encoding, decoding and publishing."""

import itertools
import json
from datetime import date, datetime
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from skyledger.ingest import publisher, queries, sql
from skyledger.ingest.messages import (
    decode_messages,
    encode_messages,
    decode_valid_readings,
)
from skyledger.ingest.publisher import dry_run, publish
from skyledger.models.sql import FLAT_HISTORY
from skyledger.operators.frames import create_local_frame
from skyledger.operators.numbering import number_counted_rows
from skyledger.schemas import MESSAGE, MESSAGE_READING, OBSERVATION
from skyledger.sources.kafka import KafkaTopic, from_kafka_records, to_kafka_records
from tests.support.awkward import MALFORMED_MESSAGES, VALID_MESSAGES
from tests.support.brute_force import MESSAGE_FIELDS, decode_message
from tests.support.compare import assert_same_rows, bag, sql_rows
from tests.support.rows import NOW, make_df, message, observation, payload


def get_publishable_rows(delivery, source_sql):
    valid_rows_sql = f"SELECT * FROM ({source_sql}) WHERE station_id <> '' AND weather_type BETWEEN 0 AND 20"
    return [(*row[:-1], row[-1].strip()) for row in sql_rows(delivery, valid_rows_sql)]


def assert_valid_message_log(messages, *, in_date_order):
    partition_by_key = {}
    for row in messages:
        assert row.msg_key == f"{row.station_id}|{row.obs_date}"
        assert (
            partition_by_key.setdefault(row.msg_key, row.topic_partition)
            == row.topic_partition
        )
    assert set(partition_by_key.values()) <= set(range(12))

    sorted_entries = sorted(
        (row.topic_partition, row.topic_offset, row.obs_date) for row in messages
    )
    for _, partition_entries in itertools.groupby(
        sorted_entries, lambda entry: entry[0]
    ):
        _, offsets, days = zip(*partition_entries, strict=True)
        assert offsets == tuple(range(len(offsets)))
        assert not in_date_order or list(days) == sorted(days)


@pytest.fixture
def source(spark):
    rows = [
        observation(obs_date=date(year, 1, 1))
        for year in (2014, 2010, 2012, 2011, 2013)
    ]
    return make_df(spark, [*rows, observation("", date(2012, 6, 1))], OBSERVATION)


def test_published_messages_match_valid_source_rows(spark, delivery):
    messages = queries.publish_observations(spark, delivery).collect()
    source_sql = (
        f"{sql.NORMALIZE_OBSERVATIONS} WHERE year(obs_date) BETWEEN 2011 AND 2015"
    )
    assert_same_rows(
        [row[4:] for row in messages], get_publishable_rows(delivery, source_sql)
    )
    assert_valid_message_log(messages, in_date_order=False)
    for row in messages:
        body = json.loads(row.msg_value)
        assert list(body) == MESSAGE_FIELDS
        assert (body["date"], body["lat"], body["name"]) == (
            str(row.obs_date),
            row.lat,
            row.name,
        )


def test_replay_publishes_valid_history_in_date_order(spark, delivery):
    messages = queries.replay_history(spark, delivery).collect()
    assert_same_rows(
        [row[3:] for row in messages], get_publishable_rows(delivery, FLAT_HISTORY)
    )
    assert_valid_message_log(messages, in_date_order=True)


def test_valid_source_rows_are_encoded_with_station_and_date_key(spark, delivery):
    messages = queries.encode_messages(spark, delivery).collect()
    expected = get_publishable_rows(delivery, sql.NORMALIZE_OBSERVATIONS)
    assert_same_rows(
        [(key, *list(json.loads(value).values())[2:12]) for key, value in messages],
        [(f"{row[0]}|{row[1]}", *row[2:12]) for row in expected],
    )


def test_encode_decode_round_trip(spark, sample):
    readings_df = spark.read.parquet(f"{sample}/observations_streaming.parquet")
    decoded_df = decode_valid_readings(encode_messages(readings_df))
    assert bag(decoded_df, *MESSAGE_READING.names) == bag(
        readings_df, *MESSAGE_READING.names
    )


def test_decoder_accepts_only_strict_json_matching_schema(spark):
    # Synthetic test data: invalid JSON syntax that lenient parsers accept.
    nonstandard_json = [
        payload()[:-1] + suffix
        for suffix in (',"lat":NaN}', ",}", ',"tempMax":01}', "/**/}")
    ]
    malformed = {*MALFORMED_MESSAGES, *nonstandard_json, payload(date="0000-01-01")}
    messages_df = make_df(
        spark, [message(0, value) for value in (*malformed, *VALID_MESSAGES)], MESSAGE
    )

    errors = dict(
        decode_messages(messages_df).select("msg_value", "error_text").collect()
    )

    assert {value for value, error in errors.items() if error} == malformed
    assert "weatherType" in errors[payload(weatherType=128)]


def test_decoder_matches_strict_parser_on_mutated_payloads(spark):
    # Synthetic test data: one payload, truncated or mutated at every position.
    original = payload(
        tempMax=-25, weatherType=12, lat=1.5, elevation=20, name="A", extra=[{"a": 1}]
    )
    tokens = [*'{}[]",:\\-+.0e7 \t\0é', "", "null"]
    payloads = {original[:index] for index in range(len(original))} | {
        original[:index] + token + original[index + chars_replaced :]
        for index, token, chars_replaced in itertools.product(
            range(len(original) + 1), tokens, (0, 1)
        )
    }
    messages_df = make_df(spark, [message(0, text) for text in payloads], MESSAGE)

    decoded_rows = (
        decode_valid_readings(messages_df)
        .select("msg_value", *MESSAGE_READING.names)
        .collect()
    )

    expected = {text: values for text in payloads if (values := decode_message(text))}
    assert {row[0]: row[1:] for row in decoded_rows} == expected


def test_decoder_rejects_json_injection_via_prefix_or_suffix(spark):
    # Synthetic test data: fragments that close, reopen or imitate the decoder's JSON envelopes.
    fragments = [
        "",
        " ",
        "]",
        "}",
        ",",
        "[1",
        '],"x":[1',
        '],"_closed":true}',
        " junk",
        ',{"_seal":1}',
    ]
    fragments += ['],"_objects":[', payload()]
    payloads = {
        prefix + payload(extra=[1, [2]], _seal=[3]) + "".join(suffixes)
        for prefix, *suffixes in itertools.product(fragments, repeat=4)
    }
    messages_df = make_df(spark, [message(0, text) for text in payloads], MESSAGE)
    assert set(bag(decode_valid_readings(messages_df), "msg_value")) == set(
        filter(decode_message, payloads)
    )


def test_years_filter_selects_inclusive_min_to_max_range(source):
    result = dry_run(source, years=[2013, 2011])
    assert (result.sent, result.rejected) == (3, 1)


def test_max_rows_keeps_earliest_dates(source, warehouse):
    message_log = warehouse.table("observation_messages")
    assert publish(source, message_log, NOW, max_rows=2).sent == 2
    assert set(bag(message_log.read(), "msg_key")) == {
        "AS001|2010-01-01",
        "AS001|2011-01-01",
    }


@pytest.mark.parametrize("max_rows", [1, 4, 5, 9])
def test_max_rows_allows_partial_day(spark, warehouse, max_rows):
    rows = [
        observation(station_id, date(year, 1, 1))
        for year in (2011, 2010)
        for station_id in "DCBA"
    ]
    message_log = warehouse.table("observation_messages")
    publish(
        make_df(spark, rows, OBSERVATION),
        message_log,
        NOW,
        max_rows=max_rows,
        in_date_order=True,
    )
    expected_keys = [
        f"{row['station_id']}|{row['obs_date']}" for row in rows[::-1][:max_rows]
    ]
    assert sorted(bag(message_log.read(), "msg_key").elements()) == sorted(
        expected_keys
    )


@pytest.mark.parametrize("in_date_order", [False, True])
def test_publish_from_files_checkpoints_only_row_counts(
    spark, sample, warehouse, in_date_order
):
    source_df = spark.read.parquet(f"{sample}/observations_source.parquet")
    with patch.object(
        DataFrame, "checkpoint", autospec=True, side_effect=lambda df: df
    ) as spy:
        publish(
            source_df,
            warehouse.table("observation_messages"),
            NOW,
            in_date_order=in_date_order,
        )
    assert not any("station_id" in call.args[0].columns for call in spy.call_args_list)


def test_publish_supports_local_and_repartitioned_dataframes(source, warehouse):
    message_log = warehouse.table("observation_messages")
    for df in (source, source.repartition(3)):
        assert publish(df, message_log, NOW).sent == 5
    assert len(bag(message_log.read(), "topic_partition", "topic_offset")) == 10


def test_numbering_fails_when_partitioning_changes_after_counting(spark):
    df = spark.range(4, numPartitions=2).withColumn("group", F.lit(0))
    counts_df = create_local_frame(
        spark, [(0, 0, 1), (1, 0, 3)], "task int, group int, row_count long"
    )
    with pytest.raises(Exception, match="changed their tasks"):
        number_counted_rows(df, counts_df, "number", "group").collect()


def test_replay_preserves_date_order_within_each_kafka_partition(
    spark, sample, monkeypatch
):
    batches = []

    def fake_send(_topic, messages_df):
        batches.append(
            to_kafka_records(messages_df)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )

    monkeypatch.setattr(KafkaTopic, "send", fake_send)
    monkeypatch.setattr(publisher, "ROWS_PER_ORDERED_TASK", 1000)
    history_df = spark.read.parquet(
        f"{sample}/observations_historical.parquet"
    ).repartition(4)

    result = publish(
        history_df, KafkaTopic("unused", "readings", 3), NOW, in_date_order=True
    )

    assert len(batches) > 1 and sum(map(len, batches)) == result.sent
    for partition in range(3):
        partition_batches = [
            [row for row in batch if row.partition == partition] for batch in batches
        ]
        days = [row.key[-10:] for batch in partition_batches for row in batch]
        assert days == sorted(days)
        for batch in partition_batches:
            assert (
                len({row.task for row in batch}) <= 1
                or len({row.key[-10:] for row in batch}) == 1
            )


def test_offsets_continue_across_runs(source, warehouse):
    message_log = warehouse.table("observation_messages")
    for _ in range(3):
        publish(source, message_log, NOW, years=[2010])
    assert sorted(bag(message_log.read(), "topic_offset").elements()) == [0, 1, 2]


def test_kafka_records_map_to_and_from_message_schema(spark):
    sent_at = datetime(2024, 1, 1)
    kafka_schema = (
        "key binary, value binary, partition int, offset long, timestamp timestamp"
    )
    records_df = create_local_frame(
        spark, [(b"k", "é".encode(), 3, 9, sent_at)], kafka_schema
    )

    messages_df = from_kafka_records(records_df)

    assert messages_df.schema.simpleString() == MESSAGE.simpleString()
    assert tuple(messages_df.first()) == (9, 3, "k", "é", sent_at)
    assert to_kafka_records(messages_df).first().asDict() == {
        "key": "k",
        "value": "é",
        "partition": 3,
    }
