"""Compare strict JSON parsing with Python's parser. The corrupted bodies are synthetic."""

import json
import random
from datetime import datetime

from pyspark.sql.functions import map_entries, sort_array, transform_values

from crosswake.analytics.audits import profile_json_fields
from crosswake.functions.documents import parse_iso_time
from crosswake.operators.lines import parse_lines, with_json_fields
from crosswake.plans.ingest import ingest_lines
from crosswake.sources.tables import SIGNAL_LINES
from tests.builders import LOADED_AT, make_df
from tests.compare import assert_same_rows

VALID_JSON = (
    r'{"_id":"a\"b","tags":[1,"x",null],"book":{"bid":-1.5e3,"ok":true},"memo":"é"}'
)
DEEPLY_NESTED_JSON = '[{"k":' * 550 + "0" + "}]" * 550
JSON_TYPE_NAMES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def make_corrupted_json(rng: random.Random) -> str:
    text = VALID_JSON
    for _ in range(rng.randint(1, 3)):
        position = rng.randrange(len(text) + 1)
        inserted = rng.choice(["", *"{}[]\",:\\0 \t'x"])
        text = text[:position] + inserted + text[position + rng.choice([0, 1, 1, 6]) :]
    return text


def reference_field_types(body: str) -> list[tuple[str, str]] | None:
    try:
        parsed = json.loads(body, parse_constant=int)
    except ValueError:
        return None
    if not isinstance(parsed, dict):
        return None
    return sorted(
        (name, JSON_TYPE_NAMES[type(value)]) for name, value in parsed.items()
    )


def find_parse_mismatches(spark, bodies: list[str]) -> list[tuple]:
    parsed_df = with_json_fields(
        make_df(spark, [(body,) for body in bodies], "body string")
    )
    field_types = sort_array(
        map_entries(transform_values("fields", lambda _, v: v.type))
    )
    return [
        (b, t)
        for b, t in parsed_df.select("body", field_types).collect()
        if t != reference_field_types(b)
    ]


def test_parser_accepts_single_json_objects_and_rejects_other_bodies(spark):
    rng = random.Random(9)
    bodies = [make_corrupted_json(rng) for _ in range(20_000)]
    bodies += [
        '{"a":NaN}',
        '{"a":1e999}',
        '{"a":1}/**/',
        '{"a":1,"a":"x"}',
        '{"a":{"b":1,"b":2}}',
    ]
    assert not find_parse_mismatches(spark, bodies)


def test_deeply_nested_json_is_validated_strictly(spark):
    rng = random.Random(3)
    bodies = [f'{{"a":{"[" * n}{"]" * n}}}' for n in range(995, 1005)]
    bodies += [
        make_corrupted_json(rng).replace("null", DEEPLY_NESTED_JSON) for _ in range(150)
    ]
    bodies += [
        f'{{"😀":"]","a":{DEEPLY_NESTED_JSON.replace("0", make_corrupted_json(rng))}}}'
        for _ in range(150)
    ]
    assert 30 < sum(reference_field_types(body) is not None for body in bodies) < 280
    assert not find_parse_mismatches(spark, bodies)


def test_deeply_nested_value_is_preserved_verbatim(spark):
    body = f'{{"_id":"a","x":{DEEPLY_NESTED_JSON},"createdTime":"2024-01-01T00:00:00","y":"[\\""}}'
    (line,) = parse_lines(
        make_df(spark, [(1, "vol", body, LOADED_AT)], SIGNAL_LINES.ddl)
    ).collect()
    assert (line.fault, line.extra_fields) == (
        None,
        f'{{"x":{DEEPLY_NESTED_JSON},"y":"[\\""}}',
    )


def test_large_values_and_duplicate_nested_keys_are_ingested_and_profiled(
    spark, warehouse
):
    values = {
        "string": f'"{"x" * 21_000_000}"',
        "number": "9" * 1100,
        "object": '{"k":1,"k":2}',
    }
    values["array"] = json.dumps(["\n" * 100_000])
    time_field = '"createdTime":"2024-01-01T00:00:00"'
    bodies = [
        f'{{"_id":"{json_type}",{time_field},"x":{value}}}'
        for json_type, value in values.items()
    ]
    lines_df = make_df(
        spark,
        [(n, "vol", b, LOADED_AT) for n, b in enumerate(bodies)],
        SIGNAL_LINES.ddl,
    )
    assert_same_rows(
        ingest_lines(lines_df, warehouse).select("status"), [("stored",)] * len(values)
    )
    profile_df = (
        profile_json_fields(lines_df)
        .filter("field_name = 'x'")
        .select("json_type", "line_count")
    )
    assert_same_rows(profile_df, [(json_type, 1) for json_type in values])


def test_parse_iso_time_accepts_only_valid_timestamps_in_exact_format(spark):
    valid = [
        "2024-02-29T23:59:59",
        "2024-03-10T02:30:00.5",
        "0001-01-01T00:00:00.123456",
    ]
    invalid = [
        *(
            "2023-02-29T00:00:00",
            "2024-01-01T24:00:00",
            "2024-01-01T00:00:60",
            "2024-1-1T0:0:0",
        ),
        *(
            "2024-01-01T00:00:00.",
            "2024-01-01T00:00:00+09:00",
            " 2024-01-01T00:00:00",
            "now",
        ),
        *("0000-01-01T00:00:00", "２０２４-01-01T00:00:00", None),
    ]
    df = make_df(spark, [(text,) for text in valid + invalid], "text string")
    assert_same_rows(
        df.select("text", parse_iso_time("text").alias("time")).toArrow().to_pylist(),
        [
            *((text, datetime.fromisoformat(text)) for text in valid),
            *((text, None) for text in invalid),
        ],
    )
