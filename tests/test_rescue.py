"""Tests for skipping schema-conforming fields when extracting rescued data. The JSON edge cases are synthetic."""

import random

from pyspark.sql import functions as F

from histmart.functions import json_values
from histmart.sources.documents import DECLARED_FIELDS, parse_creatures
from tests.building import make_df
from tests.comparing import assert_same_rows

DEEPLY_NESTED_JSON = "[" * 12 + '{"id":1,"name":"x"}' + "]" * 12


def test_prunes_fields_that_clearly_match_schema(spark):
    expected = [
        (
            '{"id":1,"moves":[{"name":"a\\"],"}],"t":{"id":1,"b":2},"name":"x"}',
            '{"t":{"id":1,"b":2},"name":"x"}',
        ),
        (
            ' { "id" : -1 , "height":1.0,"name":7,"is_default":true,"b":0}',
            ' { "height":1.0,"name":7,"b":0}',
        ),
        (
            f'{{"id":1,"moves":{DEEPLY_NESTED_JSON},"name":"x","b":0}}',
            f'{{"moves":{DEEPLY_NESTED_JSON},"name":"x","b":0}}',
        ),
        ('{"moves":[' + '{"name":"a\\n"},' * 20_000 + '{}],"b":0}', '{"b":0}'),
        ("{}", "{}"),
    ]
    json_df = make_df(spark, [pair[:1] for pair in expected], "body string")
    assert_same_rows(
        json_df.select(
            "body", json_values.without_fitting_members(F.col("body"), DECLARED_FIELDS)
        ),
        expected,
    )


def test_field_pruning_preserves_rescued_data(spark, monkeypatch):
    keys = [
        "id",
        "name",
        "moves",
        "sprites",
        "is_default",
        "weight",
        "n\\u0061me",
        "names",
        "tags",
        "",
        'a\\"id',
    ]
    values = [
        "1",
        "-0",
        "1.50",
        "1e3",
        "9" * 18,
        "9" * 19,
        "true",
        "null",
        '"x"',
        '"\\\\"',
        '"],\\"id\\":1,"',
        DEEPLY_NESTED_JSON,
    ]
    values += ["[]", "{}", '[{"name":"}"},{"name":2}]', '{"id":1,"name":"x","z":0.10}']
    rng = random.Random(0)

    def generate_document() -> str:
        padding = rng.choice(["", " ", "\t"])
        members = (
            f'{padding}"{key}"{padding}:{padding}{rng.choice(values)}{padding}'
            for key in rng.choices(keys, k=4)
        )
        return f"{padding}{{{','.join(members)}}}{padding}"

    json_df = make_df(
        spark, [(generate_document(),) for _ in range(2000)], "body string"
    )
    rescued_rows = parse_creatures(json_df).select("body", "rescued_data").collect()
    monkeypatch.setattr(
        json_values,
        "without_fitting_members",
        lambda json_col, declared_fields: json_col,
    )
    assert_same_rows(
        rescued_rows, parse_creatures(json_df).select("body", "rescued_data")
    )
    assert 1000 < sum(row.rescued_data is not None for row in rescued_rows) < 2000
