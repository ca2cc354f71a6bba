"""Message encoding and parsing."""

import json

from pyspark.sql import functions as F

from podium.functions.messages import decode_rows, parse_result_messages, to_message_frame
from podium.plans.tables import BIO_DB_SCHEMA, bio_db


def test_to_message_frame_leaves_out_nulls(spark):
    df = spark.createDataFrame([(1, None, 2.5), (None, None, None), (3, "", None)], "a int, b string, c double")
    rows = to_message_frame(df).collect()
    assert all(r.key is None for r in rows)
    assert [json.loads(r.value) for r in rows] == [{"a": 1, "c": 2.5}, {}, {"a": 3, "b": ""}]


BODIES = [
    # Bodies made up for the test, including broken ones.
    ('{"athlete_id": 100142, "sport": "Rowing", "medal": null, "timestamp": "2026-02-06 00:01:02"}', (100142, "Rowing", None, "2026-02-06 00:01:02")),
    ('{"athlete_id": "103886", "sport": "Judo"}', (None, "Judo", None, None)),
    ('{"athlete_id": 5000102218, "sport": "Judo"}', (None, "Judo", None, None)),
    ('{"athlete_id": 1.5, "sport": "Judo"}', (None, "Judo", None, None)),
    ('{"ATHLETE_ID": 7, "Sport": "Judo"}', (None, None, None, None)),
    ('{"athlete_id": 7, "sport": "Caf\\u00e9\\n", "timestamp": 1770336000000, "extra": {"x": 1}}', (7, "Café\n", None, "1770336000000")),
    ('{"athlete_id": 7, "sport": "Ro', (None, None, None, None)),
    ("athlete_id=7;sport=Judo", (None, None, None, None)),
    ("42", (None, None, None, None)),
    ("", (None, None, None, None)),
    (None, (None, None, None, None)),
    ('{"athlete_id": -2147483648, "medal": ""}', (-2147483648, None, "", None)),
]


def test_parse_result_bodies(spark):
    df = spark.createDataFrame([(i, b) for i, (b, _) in enumerate(BODIES)], "offset long, value string")
    got = {r.offset: (r.athlete_id, r.sport, r.medal, r.timestamp) for r in parse_result_messages(df, keep=("offset",)).collect()}
    for i, (_, want) in enumerate(BODIES):
        assert got[i] == want, BODIES[i][0]


def test_messages_round_trip_to_typed_rows(spark, sf0001):
    table = bio_db(spark, sf0001)
    back = decode_rows(to_message_frame(table), BIO_DB_SCHEMA)
    assert back.schema == table.schema
    assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0
