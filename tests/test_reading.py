"""Test parsing of JSON documents, values and envelopes. The malformed inputs are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from changeloom.functions.documents import text, with_parsed_json
from changeloom.functions.sql import literal
from changeloom.functions.values import PLACEHOLDER, try_cast_text
from changeloom.operators.batches import compute_batch_stats
from changeloom.operators.decode import IS_TOMBSTONE, decode
from changeloom.operators.discovery import infer_field_types, extract_field_values
from changeloom.sources.frames import create_local_df
from changeloom.sources.landing import RECORD_SCHEMA
from changeloom.tables import TableSpec
from tests.builders import make_record


def evaluate(spark, payloads, expression):
    df = create_local_df(
        spark,
        ({"record_content": payload} for payload in payloads),
        "record_content STRING",
    )
    return dict(
        with_parsed_json(df, document="record_content")
        .selectExpr("record_content", expression)
        .collect()
    )


@pytest.mark.parametrize(
    ("sql_type", "fits", "misfits"),
    [
        (
            "BIGINT",
            {"7": 7, "-007": -7, str(2**63 - 1): 2**63 - 1},
            ["7.0", "+7", " 7", "7\n", "", str(2**63), "٧"],
        ),
        (
            "DOUBLE",
            {"2.50": 2.5, "1E3": 1000.0},
            ["NaN", "Infinity", "1e999", "1d", "1,5"],
        ),
        (
            "DECIMAL(4,2)",
            {"1.005": Decimal("1.01"), "-1.005": Decimal("-1.01")},
            ["99.995", "x"],
        ),
        ("BOOLEAN", {"true": True, "false": False}, ["TRUE", "yes", "1"]),
        (
            "DATE",
            {"2024-02-29": date(2024, 2, 29)},
            ["2025-02-29", "2025-1-5", "2025", "0000-01-01"],
        ),
        (
            "TIMESTAMP_NTZ",
            {"2025-03-09 02:30:00.5": datetime(2025, 3, 9, 2, 30, 0, 500000)},
            [
                "2025-03-09",
                "2025-03-09T02:30:00Z",
                "2025-03-09T24:00:00",
                "2025-03-09T02:30:00.1234567",
            ],
        ),
        ("STRING", {"": "", f" {PLACEHOLDER}": f" {PLACEHOLDER}"}, []),
    ],
)
def test_try_cast_accepts_only_valid_values_for_each_type(
    spark, sql_type, fits, misfits
):
    expected = fits | dict.fromkeys([*misfits, PLACEHOLDER, None])
    assert (
        evaluate(spark, expected, try_cast_text("record_content", sql_type)) == expected
    )


def test_field_extraction_requires_single_valid_object_with_unique_keys(spark):
    invalid = [
        '{"a":1',
        '{"a":1} x',
        '{"a":1}]',
        '{"a":1},{"a":2}',
        '{"a":1,"a":1}',
        "{'a':1}",
        '[{"a":1}]',
        "",
        None,
    ]
    expected = {'{"a":1}': "1", ' \n{"a" : 1}\t': "1"} | dict.fromkeys(invalid)
    assert evaluate(spark, expected, text("document", "a")) == expected


def test_extracted_text_is_compact_with_sorted_keys_and_no_trailing_zeros(spark):
    expected = {
        '{"a": 7.0}': "7",
        '{"a": "7.0"}': "7.0",
        '{"a": {"z": [1.50], "b": null}}': '{"b":null,"z":[1.5]}',
    }
    assert evaluate(spark, expected, text("document", "a")) == expected


def test_trailing_content_cannot_spoof_end_of_input_sentinel(spark):
    spoofed_payloads = ['{"a":5},{"end of text":0}', '{"a":5},{"end of text":0}]']
    assert evaluate(spark, spoofed_payloads, text("document", "a")) == dict.fromkeys(
        spoofed_payloads
    )


def test_expands_scientific_notation_exactly_except_in_strings_or_malformed_numbers(
    spark,
):
    values = {"1e3": "1000", "1.5E3": "1500", "-1.0E7": "-10000000", "25e-4": "0.0025"}
    values |= {"0e+05": "0", "1e300": "1.0E300"}
    values |= {
        "9.007199254740993e15": "9007199254740993",
        '[1e2 ,"\\"1e2,",true]': '[100,"\\"1e2,",true]',
    }
    values |= dict.fromkeys(["01e3", "1.e3", "+1e3", "1e3e3"])
    expected = {f'{{"a":{value}}}': normalized for value, normalized in values.items()}
    assert evaluate(spark, expected, text("document", "a")) == expected
    records_df = create_local_df(
        spark, [make_record(1, "c", None, '{"a":1e3}')], RECORD_SCHEMA
    )
    assert (
        infer_field_types(extract_field_values(records_df)).first().data_type
        == "BIGINT"
    )


def test_resolves_key_from_payload_when_case_differs(spark):
    rows = [
        make_record(1, "u", {"ID": 1}, {"id": 1}),
        make_record(2, "u", None, {"id": 2}),
    ]
    decoded_df = decode(
        create_local_df(spark, rows, RECORD_SCHEMA),
        TableSpec.of("item", ["ID"], {"id": "BIGINT"}),
    )
    assert [row.key_0 for row in decoded_df.select("key_0").collect()] == [1, 2]


def test_detects_tombstones(spark):
    expected = dict.fromkeys([None, "", "  0 ", "😀", "null", " null\n"], True)
    expected |= dict.fromkeys(["{}", "10", "NULL"], False)
    assert evaluate(spark, expected, IS_TOMBSTONE) == expected


@pytest.mark.parametrize(
    "value", ["it's", "back\\slash\\u0041", "${spark.master}", "a\nb", '"', ""]
)
def test_literals_round_trip_through_sql_parser(spark, value):
    assert spark.range(1).selectExpr(literal(value)).first()[0] == value


def test_decode_falls_back_to_payload_when_headers_and_message_key_yield_null(spark):
    payload = {"id": "7", "__op": "d", "__source_ts_ms": 5, "__lsn": "6"}
    rows = [
        make_record(1, "u", {"id": 1}, payload, at=2, lsn=3),
        make_record(2, None, {"id": "x"}, payload, at=10**17, lsn=None),
    ]
    decoded_df = decode(
        create_local_df(spark, rows, RECORD_SCHEMA),
        TableSpec.of("item", ["id"], {"id": "BIGINT"}),
    )
    assert decoded_df.select("operation", "source_ts_ms", "lsn", "key_0").collect() == [
        ("u", 2, 3, 1),
        ("d", 5, 6, 7),
    ]


def test_flags_column_only_for_top_level_placeholder_in_valid_payload(spark):
    payloads = [
        f'{{"plain":"{PLACEHOLDER}","spaced" :\n"{PLACEHOLDER}","unmapped":"{PLACEHOLDER}"}}',
        f'{{"escaped":"\\u005f{PLACEHOLDER[1:]}"}}',
        f'{{"outer":{{"nested":"{PLACEHOLDER}"}},"longer":"{PLACEHOLDER}!"}}',
        f'{{"cut":"{PLACEHOLDER}"',
        None,
    ]
    records_df = create_local_df(
        spark,
        (make_record(i, "u", None, payload) for i, payload in enumerate(payloads)),
        RECORD_SCHEMA,
    )
    column_names = ["plain", "spaced", "escaped", "outer", "nested", "longer", "cut"]
    stats = compute_batch_stats(
        records_df, TableSpec.of("item", ["id"], dict.fromkeys(column_names, "STRING"))
    )
    assert (stats.records, stats.last_landing_key, stats.flagged) == (
        5,
        4,
        {"plain", "spaced", "escaped"},
    )


def test_infers_field_type_from_all_values(spark):
    cases = {
        "BOOLEAN": [True, None, PLACEHOLDER],
        "BIGINT": [1, 7.0, -(2**63)],
        "DECIMAL(38,0)": [1, 2**63, None],
        "DOUBLE": [1, 2**63, 0.5],
        "VARIANT": [{}, [1], None],
        "STRING mixed": [1, "1", True],
        "STRING empty": [None, None, PLACEHOLDER],
    }
    rows = (
        make_record(i, "c", None, {name: values[i] for name, values in cases.items()})
        for i in range(3)
    )
    types_df = infer_field_types(
        extract_field_values(create_local_df(spark, rows, RECORD_SCHEMA))
    ).select("column_name", "data_type")
    assert dict(types_df.collect()) == {name: name.split()[0] for name in cases}
