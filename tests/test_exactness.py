"""Exports give every text back, only valid JSON counts, and lake checks report real failures."""

from __future__ import annotations

import uuid

import pytest

from mobility_lake.functions import payloads
from mobility_lake.sources import files, lake


def test_csv_gives_every_text_back(spark, scratch):
    texts = [" lead", "trail ", "", None, 'a "quoted" word', "two\nlines", "comma, too", "\\", "é"]  # made up for the test
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, name string")
    path = f"{scratch}/{uuid.uuid4().hex}"
    files.write_csv(df.coalesce(1), path)
    assert {r.id: r.name for r in files.read_exported_csv(spark, path, df.schema).collect()} == dict(enumerate(texts))


def test_only_valid_json_has_data(spark):
    bodies = {  # made up for the test
        '{"data": [1, 2]}': 2, ' {"data": []} \n': 0, "{'data': [1]}": None, '{"data": [NaN]}': None, '{"data": [1]} more': None,
        '{"data": [1]}{"data": [1]}': None, '{"data": [1]}]': None, '{"data": [1': None, "": None, "null": None, '{"data": 3}': None,
        '{"data":[1]},"x":1': None, '{"data":[1]},{"data":[1]}': None, '{"data":["a,b]"]}': 1,
    }
    df = spark.createDataFrame([(b,) for b in bodies] + [(None,)], "body string")
    got = {r.body: r.n for r in df.select("body", payloads.data_array_size("body").alias("n")).collect()}
    assert got == bodies | {None: None}
