"""Payload parsing matches Python's JSON parser. The payloads are synthetic, and many are intentionally malformed."""

import json
from collections import Counter
from decimal import Decimal

from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martwright.functions.payload import TEXT_PATHS, flatten_payload, is_json_object
from martwright.operators.profile import profile_json_paths
from tests.support import frame

INVALID = object()
KEYS = [
    "device",
    "device",
    "os",
    "os",
    "page",
    "url",
    "seal",
    "pair",
    "misfit",
    "a.b",
    "",
    ":",
    "\\u006fs",
]
SCALARS = [
    '"ios"',
    '""',
    '":"',
    '"a\\":\\"b"',
    '"\\u00e9\\n"',
    '"x,y"',
    "7",
    "-1.5",
    "true",
    "null",
]
CORRUPTION_FRAGMENTS = [
    "",
    " ",
    '"',
    "'",
    ",",
    ":",
    "}",
    "]",
    "{",
    "[",
    "\\",
    "x",
    "\t",
    "NaN",
    ",{}",
    "]}",
]

documents = st.recursive(
    st.sampled_from(SCALARS),
    lambda values: st.one_of(
        st.lists(values, max_size=2).map(lambda items: f"[{', '.join(items)}]"),
        st.lists(
            st.builds('"{}":{}'.format, st.sampled_from(KEYS), values), max_size=4
        ).map(lambda members: f"{{{','.join(members)}}}"),
    ),
    max_leaves=12,
)


def parse(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return INVALID


def get_leaf_paths(node, path="$"):
    if isinstance(node, dict):
        return [
            leaf
            for key, value in node.items()
            for leaf in get_leaf_paths(value, f"{path}.{key}")
        ]
    type_names = {
        str: "string",
        bool: "boolean",
        list: "array",
        type(None): "null",
        object: "invalid",
    }
    return [(path, type_names.get(type(node), "number"))]


def assert_agrees_with_python(spark, payloads):
    events_df = frame(
        spark,
        [(text, text, None) for text in payloads],
        "text string, event_payload string, time date",
    )
    for row in flatten_payload(
        events_df.withColumn("is_object", is_json_object(F.col("text")))
    ).collect():
        document = parse(row.text)
        assert (row.payload_valid, row.is_object) == (
            document is not INVALID,
            isinstance(document, dict),
        ), row.text
        for name, path in TEXT_PATHS.items():
            expected = document
            for key in path.split("."):
                expected = expected.get(key) if isinstance(expected, dict) else None
            actual = (
                row[name]
                if expected is None or isinstance(expected, str)
                else json.loads(row[name])
            )
            assert actual == expected, row.text

    path_counts = {
        (row.json_path, row.value_type): row.event_count
        for row in profile_json_paths(events_df, "text", "time").collect()
    }
    assert path_counts == Counter(
        leaf for text in payloads for leaf in set(get_leaf_paths(parse(text)))
    )


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)
@given(texts=st.lists(documents, min_size=60, max_size=60))
def test_generated_documents(spark, texts):
    wrappers = [
        "{}",
        '{{"device":{}}}',
        '{{"device":{{"os":{}}}}}',
        '{{"device":{{"os":"a"}},"device":{}}}',
    ]
    assert_agrees_with_python(
        spark, [wrapper.format(text) for text in texts for wrapper in wrappers]
    )


def test_corruption_at_every_position(spark):
    text = '{"device":{"os":"ios","n":-10.5,":5,":[1,":"]},"page": {"url": "/a"},"device":{"os":"tv"}}'
    positions = range(len(text) + 1)
    corrupted = [
        text[:pos] + fragment + text[pos + num_deleted :]
        for pos in positions
        for fragment in CORRUPTION_FRAGMENTS
        for num_deleted in (0, 1)
    ]
    assert_agrees_with_python(
        spark, [None, *corrupted, *(text[:pos] for pos in positions)]
    )


def test_long_and_deeply_nested_payloads_are_fully_parsed(spark):
    payload = json.dumps({"debug": '"\\' * 30_000, "page": {"url": "/" + "p" * 60_000}})
    assert_agrees_with_python(
        spark,
        [
            payload,
            payload[:-1],
            payload.replace("debug", "device"),
            '{"a":' * 60 + "1" + "}" * 60,
        ],
    )


def test_pathological_payloads_do_not_fail_the_job(spark):
    payloads = [
        "[" * 990 + "]" * 990,
        "[" * 50_000,
        '{"commerce":{"value":' + "9" * 2000 + "}}",
        '{"device":{"os":"\\ud800"}}',
        "\ufeff{}",
        "\x00",
    ]
    flattened_rows = flatten_payload(
        frame(spark, [(text,) for text in payloads], "event_payload string")
    ).collect()
    assert [row.commerce_value for row in flattened_rows] == [None] * len(payloads)


def test_non_string_values_are_extracted_consistently_across_payload_shapes(spark):
    literals = [
        "2.0",
        "0.0001",
        "1234567890123456.78",
        "1234567890123456.79",
        "1e400",
        "-0",
        "9" * 1001,
        "true",
    ]
    expected = dict(zip(literals, literals)) | {
        '{"b":1, "a":2}': '{"a":2,"b":1}',
        '{"a":2, "b":1}': '{"a":2,"b":1}',
        '[1.50, "1.50", "a \\" 2, ", {"c" : null}]': '[1.50,"1.50","a \\" 2, ",{"c":null}]',
    }
    rows = [
        (value, f'{{{extra_field}"experiment":{{"{key}": {value}}}}}')
        for value in expected
        for key in ("bucket", "\\u0062ucket")
        for extra_field in ("", '"device":"x",')
    ]
    for row in flatten_payload(
        frame(spark, rows, "value string, event_payload string")
    ).collect():
        assert row.experiment_bucket == expected[row.value]


def test_oversized_number_does_not_affect_other_fields(spark):
    number = "9" * 1001
    numbers = ",".join(["1"] * 20_000)
    extra_fields = [
        f'"commerce":{{"value":{number}}}',
        f'"debug":[{numbers},-0.{number}]',
        f"{number}:1",
        f'"a":0{number}',
    ]
    assert_agrees_with_python(
        spark, [f'{{"device":{{"os":"ios"}},{field}}}' for field in extra_fields]
    )


def test_duplicate_path_is_counted_once_per_row(spark):
    assert_agrees_with_python(spark, ['{"a.b.c.d":1,"a":{"b":{"c":{"d":2}}}}'] * 2)


def test_commerce_values_are_accurate_to_the_cent(spark):
    expected = {
        "7050301020406080.93": "7050301020406080.93",
        "7.05030102040608093e15": "7050301020406080.93",
        "0.004" + "9" * 40: "0.00",
        "-21.245": "-21.25",
        '"29.835"': "29.84",
        "9999999999999999.994": "9999999999999999.99",
        "12": "12.00",
        '"1e-10000"': "0.00",
        "-1e-" + "9" * 400: "0.00",
        "0e999999": "0.00",
        "5e-3": "0.01",
        '" +.5E1 "': "5.00",
        "1" + "0" * 2000 + "e-1999": "10.00",
        "0." + "0" * 2000 + "25e2001": "2.50",
    }
    invalid_values = [
        "9999999999999999.995",
        "1e400",
        '"1e99999999"',
        "1e16",
        "9" * 1001,
        '"."',
        '"e5"',
    ]
    invalid_values += [
        '"n/a"',
        '"12,50"',
        '""',
        '"NaN"',
        "true",
        "null",
        "[1]",
        '{"a":1}',
    ]
    rows = [
        (value, f'{{"device":{device},"commerce":{{"value":1,"value":{value}}}}}')
        for value in [*expected, *invalid_values]
        for device in ("{}", '"odd shape"')
    ]
    for row in flatten_payload(
        frame(spark, rows, "value string, event_payload string")
    ).collect():
        assert row.payload_valid
        assert row.commerce_value == (
            Decimal(expected[row.value]) if row.value in expected else None
        ), row.value
