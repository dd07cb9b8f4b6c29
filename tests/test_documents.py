"""Tests for JSON and timestamp parsing. All inputs are synthetic, and many are deliberately malformed."""

import json
import random
import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from histmart.functions.times import stamp_time, format_timestamp
from histmart.model import (
    DOUBLE,
    BOOLEAN,
    JSON_KEYS,
    LONG,
    STRING,
    struct_type,
    struct_array_type,
)
from histmart.plans import inference
from histmart.plans.inference import infer_leaf_types, evolve_schema
from histmart.sources.documents import DECLARED_FIELDS, parse_creatures, parse_fields
from tests.building import make_creature_json, make_df
from tests.comparing import assert_same_rows

INVALID_DOCUMENTS = [
    *(
        None,
        "",
        "  ",
        "null",
        "7",
        '"text"',
        "[]",
        '[{"id": 1}]',
        "Bad Gateway",
        "<html></html>",
    ),
    *(
        '{"id": 1',
        '{"id": 1, "name": "to',
        '{"id": 1,}',
        "{'id': 1}",
        "{id: 1}",
        '{"id": 01}',
        '{"x": NaN}',
    ),
    *(
        '{"id": 1} x',
        '{"id": 1}{"id": 2}',
        '{"id": 1},{"id": 2}',
        '{"id": 1}}}',
        '{"id": 1},"x":{}',
        '{"x": [1,]}',
    ),
    *('{"x": "\\q"}', '{"x": "a\tb"}', '{"x": {"y" 1}}', '{"id": 1} // note'),
]
EDGE_CASE_DOCUMENTS = [
    *(
        "{}",
        ' \t{"id": 1}\r',
        '{\n"id"\n:\n1\n}',
        '{"ID": 1, "Name": "x"}',
        '{"parts": 1, "flaw": "x"}',
    ),
    *(
        '{"id": "12"}',
        '{"id": 12.0}',
        '{"id": 1e2}',
        '{"id": 9223372036854775807}',
        '{"id": 9223372036854775808}',
    ),
    *(
        '{"id": ""}',
        '{"name" : 12}',
        '{"n\\u0061me": true}',
        '{"name": "\\"name\\": 1 \\u00e9\\n"}',
        '{"name": {}}',
    ),
    *(
        '{"id": 1, "id": 2}',
        '{"id": "x", "id": 2}',
        '{"id": 1, "id": "x"}',
        '{"x": 1, "x": null, "y": 1, "y": "2"}',
    ),
    *(
        '{"is_default": "true"}',
        '{"is_default": 1}',
        '{"moves": {}}',
        '{"species": []}',
        '{"species": [{}]}',
    ),
    *(
        '{"moves": [1, null, {"name": 2, "learned_at": 3}], "weight": 4}',
        '{"types": [{"type": "x", "slot": 1}]}',
    ),
    *(
        '{"a\\"b": "12", "": 12, "${x}": [1.5, {"k": null}], "gone": null}',
        '{"moves": "[]", "sprites": ""}',
    ),
]
PYTHON_TYPES = {
    "long": int,
    "string": str,
    "boolean": bool,
    "array": list,
    "struct": dict,
}


def matches_type(value: object, data_type: DataType) -> bool:
    return type(value) is PYTHON_TYPES[data_type.typeName()] and (
        data_type != LONG or -(2**63) <= value < 2**63
    )


def conform_to_type(value: object, data_type: DataType) -> object:
    if not matches_type(value, data_type):
        return None
    if isinstance(data_type, StructType):
        return {
            field.name: conform_to_type(value.get(field.name), field.dataType)
            for field in data_type
        }
    return (
        [conform_to_type(item, data_type.elementType) for item in value]
        if isinstance(data_type, ArrayType)
        else value
    )


def corrupt_value(value: object, rng: random.Random) -> object:
    if rng.random() < 0.04:
        return rng.choice(
            [None, 3, 2.5, "3", "", True, [], [1], ["x"], {}, {"name": 1}]
        )
    if isinstance(value, dict):
        return {key: corrupt_value(member, rng) for key, member in value.items()}
    return (
        [corrupt_value(item, rng) for item in value]
        if isinstance(value, list)
        else value
    )


def corrupt_text(text: str, rng: random.Random) -> str:
    pos = rng.randrange(len(text))
    return (
        text[:pos]
        + rng.choice(["", *'{}[]",:\\ 1.-'])
        + text[pos + rng.choice([0, 1, 1, 9, 999]) :]
    )


def parse_document(text: str | None) -> dict | None:
    """Parse a JSON object with Python's parser, or return None. ``int`` rejects NaN and Infinity, which are not JSON."""
    try:
        value = json.loads(text or "", parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def test_parsing_matches_strict_json_parser(spark):
    rng = random.Random(1)
    valid_document = json.loads(
        make_creature_json(
            1,
            "mossling",
            moves=[{"name": "hum", "learned_at": 2}] * 2,
            order=3,
            habitat="bog",
        )
    )
    texts = EDGE_CASE_DOCUMENTS + [
        json.dumps({key: corrupt_value(v, rng) for key, v in valid_document.items()})
        for _ in range(400)
    ]
    texts += INVALID_DOCUMENTS + [corrupt_text(text, rng) for text in texts * 8]
    rows = parse_creatures(
        make_df(spark, [(text,) for text in texts], "body string")
    ).collect()
    assert len(rows) == len(texts) and all(
        parse_document(text) is None for text in INVALID_DOCUMENTS
    )
    for row in (row.asDict(recursive=True) for row in rows):
        assert row["is_document"] == (parse_document(row["body"]) is not None), row[
            "body"
        ]
        document = parse_document(row["body"]) or {}
        for column, key in JSON_KEYS.items():
            assert row[column] == conform_to_type(
                document.get(key), DECLARED_FIELDS[key]
            ), row["body"]
        matched_keys = {
            key
            for key, value in document.items()
            if key in DECLARED_FIELDS and matches_type(value, DECLARED_FIELDS[key])
        }
        rescued_data = {
            key: value
            for key, value in document.items()
            if value is not None and key not in matched_keys
        }
        assert repr(json.loads(row["rescued_data"] or "null")) == repr(
            rescued_data or None
        ), row["body"]


def test_declared_fields_support_arbitrary_json_keys(spark):
    declared_fields = {
        "a.b `c`": STRING,
        "size": DOUBLE,
        "SIZE": BOOLEAN,
        "tags": ArrayType(STRING),
        "é/": STRING,
    }
    texts = [
        '{"a.b `c`": "x", "size": 1, "SIZE": true}',
        '{"a.b `c`": 1, "tags": ["x", 1]}',
        '{"\\u00e9\\/": 1}',
    ]
    columns = list("vwxyz")
    parsed_df = parse_fields(
        make_df(spark, [(text,) for text in texts], "body string"),
        declared_fields,
        columns,
    )
    expected = [
        ("x", 1.0, True, None, None),
        (None, None, None, ["x", None], None),
        (None,) * 5,
    ]
    assert_same_rows(parsed_df.select(*columns), expected)


def test_schema_inference_considers_all_values_per_path(spark):
    texts = [
        '{"int": 1, "wide": 1, "mixed": [{"x": 1}], "list": [{"a": true}], "none": null, "empty": [], "void": {}}',
        '{"int": null, "wide": 2.0, "mixed": "x", "list": [{"A": 1}, {"a": null}], "huge": 9223372036854775808}',
        '{"grid": [[1], []], "torn": ',
        '{"grid": [[1], []]}',
    ]
    leaf_types_df = infer_leaf_types(
        make_df(spark, [(1, text) for text in texts], "run int, body string"), "run"
    )
    assert dict(leaf_types_df.drop("run").collect()) == {
        "int": "bigint",
        "wide": "double",
        "mixed": "string",
        "list[].a": "boolean",
        "list[].A": "bigint",
        "none": "string",
        "empty[]": "string",
        "huge": "double",
        "grid[][]": "bigint",
    }


def test_schema_inference_runs_in_linear_time_on_large_values(spark):
    texts = [json.dumps({"blob": blob}) for blob in ("A" * 1_000_000, '\\"Q' * 300_000)]
    start = time.monotonic()
    leaf_types_df = infer_leaf_types(
        make_df(spark, [(1, text) for text in texts], "run int, body string"), "run"
    )
    assert_same_rows(leaf_types_df, [(1, "blob", "string")])
    assert time.monotonic() - start < 30


def test_schema_evolution_adds_nested_fields_and_skips_type_mismatches(
    spark, monkeypatch
):
    texts = [
        '{"a": [{"x": "misfit", "y": 1}, {"y": 2.5}], "b": {"lost": 1}, "d": null}',
        '{"a": {"lost": 1}, "c": {}}',
    ]
    lines_df = make_df(spark, [(text,) for text in texts], "body string")
    schema = struct_type(b=LONG, a=struct_array_type(x=LONG))
    assert evolve_schema(schema, lines_df) == struct_type(
        b=LONG, a=struct_array_type(x=LONG, y=DOUBLE), c=struct_type(), d=STRING
    )
    monkeypatch.setattr(inference, "MAX_PATHS", 3)
    with pytest.raises(ValueError, match="keys seem to be data"):
        evolve_schema(schema, lines_df)


def test_parses_only_complete_valid_timestamps(spark):
    valid_timestamps = {
        "2024-07-01 02%3A41%3A52": datetime(2024, 7, 1, 2, 41, 52),
        "2024-07-01 02:41%3A52.5": datetime(2024, 7, 1, 2, 41, 52, 500_000),
        # This time falls in a daylight saving time gap in the session time zone.
        "2024-03-10 02:30:00.000001": datetime(2024, 3, 10, 2, 30, 0, 1),
    }
    invalid_timestamps = [
        None,
        "latest",
        "2024-07-01",
        "2024-07-01T02:41:52",
        "2024-02-30 00:00:00",
        "2024-07-01 24:00:00",
    ]
    invalid_timestamps += [
        f"2024-07-01 02:41:52{suffix}" for suffix in (".", ".1234567", "Z", " ", "\n")
    ]
    timestamps_df = make_df(
        spark,
        [(text,) for text in [*valid_timestamps, *invalid_timestamps]],
        "stamp string",
    )
    assert_same_rows(
        timestamps_df.withColumn("time", stamp_time(F.col("stamp"))).withColumn(
            "text", format_timestamp("time")
        ),
        [
            (text, timestamp, f"{timestamp:%Y-%m-%d %H:%M:%S.%f}")
            for text, timestamp in valid_timestamps.items()
        ]
        + [(text, None, None) for text in invalid_timestamps],
    )
