"""Requests per minute: lateness by arrival, repeated requests and the last windows."""

import uuid
from datetime import datetime

from pyspark.sql import functions as F

from pricelake.session import checkpoint_root
from pricelake.streaming import request_volume as volume

SCHEMA = "request_id bigint, model_version string, sent_at timestamp_ntz, received_at timestamp_ntz"


def _at(minute, second=0):
    return datetime(2024, 1, 1, 9, minute, second)


def test_late_and_repeated_requests_do_not_count(spark):
    # Made-up requests in two micro-batches.
    first = [
        (1, "v1", _at(0, 5), _at(0, 6)),
        (2, "v1", _at(0, 59), _at(1)),
        (1, "v1", _at(0, 5), _at(2)),  # repeated
        (3, None, _at(20), _at(20)),
        (4, "v1", _at(9, 59), _at(20, 1)),  # late within its micro-batch
        (5, "v1", _at(10), _at(20, 2)),  # just in time
        (6, "v1", None, _at(20, 3)),
    ]
    second = [
        (5, "v1", _at(10), _at(20, 30)),  # repeated in the next micro-batch
        (7, "v1", _at(9, 58), _at(20, 31)),  # late by what the first one brought
        (8, "v2", _at(40), _at(40)),
    ]
    root = f"{checkpoint_root(spark)}/tests/{uuid.uuid4().hex}"
    sink, state = f"{root}/counts", f"{root}/state"
    read = lambda: sorted(map(tuple, volume.read_counts(spark, sink).collect()), key=str)
    volume.count_batch(spark.createDataFrame(first, SCHEMA), 0, sink, state)
    assert read() == [(_at(0), "v1", 2)]
    for _ in range(2):  # a repeated micro-batch changes nothing
        volume.count_batch(spark.createDataFrame(second, SCHEMA), 1, sink, state)
        assert read() == [(_at(0), "v1", 2), (_at(10), "v1", 1), (_at(20), None, 1)]
    volume.close_windows(spark, sink, state)
    assert read() == [(_at(0), "v1", 2), (_at(10), "v1", 1), (_at(20), None, 1), (_at(40), "v2", 1)]


def test_empty_batches_keep_the_state(spark):
    root = f"{checkpoint_root(spark)}/tests/{uuid.uuid4().hex}"
    sink, state = f"{root}/counts", f"{root}/state"
    some = spark.createDataFrame([(1, "v1", _at(0), _at(0))], SCHEMA)
    for batch, rows in enumerate([some.where(F.lit(False)), some, some.where(F.lit(False))]):
        volume.count_batch(rows, batch, sink, state)
    volume.close_windows(spark, sink, state)
    assert [tuple(r) for r in volume.read_counts(spark, sink).collect()] == [(_at(0), "v1", 1)]
