"""Tests for dead-letter redrive and message schema drift, using synthetic messages."""

import json
import re
from collections import Counter, defaultdict

import pytest

from skyledger.lifecycle.queries import redrive_dead_letters
from skyledger.lifecycle.redrive import redrive
from skyledger.monitoring.deliveries import schema_drift
from skyledger.monitoring.queries import message_schema_drift
from skyledger.plans.registry import LANDED
from skyledger.schemas import DEAD_LETTER, LANDED_OBSERVATION, MESSAGE
from skyledger.sources.tables import Table
from tests.support.awkward import MALFORMED_MESSAGES
from tests.support.brute_force import MESSAGE_FIELDS, decode_message
from tests.support.compare import assert_same_rows, bag, data_files, sql_rows
from tests.support.faults import stopping
from tests.support.rows import (
    NOW,
    dead_letter,
    make_df,
    landed,
    message,
    payload,
    write_dataset,
)

DEAD_LETTERS_SQL = """
SELECT topic_partition, topic_offset, min(raw_message), bool_or(station_id IS NOT NULL)
FROM dead_letters LEFT JOIN observations_streaming USING (topic_partition, topic_offset)
GROUP BY 1, 2
"""
MESSAGES_SQL = (
    "SELECT msg_value, make_timestamp(epoch_us(produced_at)) FROM observation_messages"
)
JSON_TYPES = {
    str: "string",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def parse_json_fields(raw_message):
    try:
        body = json.loads(raw_message, parse_constant=int)
    except (TypeError, ValueError):
        return {}
    return body if isinstance(body, dict) else {}


def repair_message(raw_message):
    body = parse_json_fields(raw_message)
    date_field = {
        "date": re.sub(r"\A(\d\d)/(\d\d)/(\d{4})\Z", r"\3-\2-\1", str(body.get("date")))
    }
    valid_fields = [
        field
        for field in body.items()
        if decode_message(json.dumps(dict([field]) | date_field))
    ]
    return decode_message(json.dumps(dict(valid_fields) | date_field))


def assert_redrive_matches_reference(spark, dataset_dir):
    expected = []
    for *message_id, raw_message, has_landed in sql_rows(dataset_dir, DEAD_LETTERS_SQL):
        if not has_landed and (reading := repair_message(raw_message)):
            expected.append(
                (*message_id, "recovered", *reading, NOW.replace(tzinfo=None))
            )
        else:
            expected.append(
                (*message_id, "already_landed" if has_landed else "dead", *[None] * 17)
            )
    assert_same_rows(redrive_dead_letters(spark, dataset_dir).collect(), expected)


def test_redrive_matches_reference_implementation(spark, delivery):
    assert_redrive_matches_reference(spark, delivery)


def test_redrive_drops_only_invalid_fields(spark, tmp_path):
    bad_values = ["7", "NaN", "", 1.5, 200, 2**40, True, [1], {"tempMin": 9}]
    fields = MESSAGE_FIELDS[8:]
    payloads = [
        payload(**{name: value}, snowDepth=3) for name in fields for value in bad_values
    ]
    payloads += [
        payload(date=day)
        for day in ("29/02/2020", "30/02/2020", "1/2/2020", "01/02/2020 ")
    ]
    dead_letters = [
        dead_letter(offset, raw_message=text or "")
        for offset, text in enumerate([*payloads, *MALFORMED_MESSAGES])
    ]
    assert_redrive_matches_reference(
        spark, write_dataset(tmp_path, dead_letters=dead_letters)
    )


@pytest.mark.parametrize("step", ["append", "_discard"])
def test_interrupted_redrive_lands_each_message_exactly_once(spark, warehouse, step):
    payloads = {0: payload(), 1: payload(tempMax="hot"), 2: "beyond repair"}
    dead_letters = [
        dead_letter(offset, raw_message=text) for offset, text in payloads.items()
    ] * 2
    warehouse.store("dead_letters", make_df(spark, dead_letters, DEAD_LETTER))
    warehouse.store(LANDED, make_df(spark, [landed(0)], LANDED_OBSERVATION))
    tables = warehouse.table("dead_letters"), warehouse.table(LANDED)

    with stopping(Table, step, after=True):
        redrive(*tables, NOW)
    redrive(*tables, NOW)
    files_before = list(map(data_files, tables))
    redrive(*tables, NOW)

    assert [bag(table.read(), "topic_offset") for table in tables] == [
        {2: 2},
        {0: 1, 1: 1},
    ]
    assert list(map(data_files, tables)) == files_before


def test_schema_drift_matches_strict_json_parser(spark, delivery):
    timestamps = defaultdict(list)
    for raw_message, produced_at in sql_rows(delivery, MESSAGES_SQL):
        for name, value in parse_json_fields(raw_message).items():
            json_type = JSON_TYPES.get(type(value), "number")
            declared_type = (
                "string" if name in ("station_id", "date", "name") else "number"
            )
            status = (
                "expected" if json_type in (declared_type, "null") else "wrong_type"
            )
            timestamps[
                name, json_type, status if name in MESSAGE_FIELDS else "unknown"
            ].append(produced_at)
    expected = [
        (*key, len(times), min(times), max(times)) for key, times in timestamps.items()
    ]
    assert_same_rows(message_schema_drift(spark, delivery).collect(), expected)


def test_schema_drift_unescapes_field_names_and_keeps_last_duplicate(spark):
    long_text = json.dumps('"' * 50_000)
    text = f' {{"l\\u0061t":1,"lat":"1","":1e999,"a\\"":{{"b":1,"b":2}},"name":{long_text}}}\n'
    drift_df = schema_drift(
        make_df(spark, [message(0, text), message(1, f"{text}{{}}")], MESSAGE)
    )
    assert bag(drift_df, "field_name", "json_type", "message_count") == Counter(
        [
            ("lat", "string", 1),
            ("", "number", 1),
            ('a"', "object", 1),
            ("name", "string", 1),
        ]
    )
