"""Tests for JSON parse status, variant extraction and flattening on synthetic documents."""

import json

import pytest
from pyspark.sql import functions as F

from tallymill.core.literals import create_sequence_df
from tallymill.functions.variant import (
    get_cast_status,
    extract_integer,
    get_field_status,
    extract_strings,
    extract_text,
    extract_typed,
)
from tallymill.operators.document_schema import find_paths, flatten_documents
from tallymill.operators.documents import parse_documents
from tallymill.plans.profiles import queries, sql
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.tables import run_sql

TEXTS_BY_PARSE_STATUS = {
    "absent": [None],
    "valid": [
        "null",
        " 1 ",
        '"]"',
        '\n{"a": {"a": 1}, "A": 2}\t',
        '[{"a": 1}, {"a": 2}]',
    ],
    "duplicate_key": ['{"a": 1, "a": 1}', '[{"b": {"a": 1, "\\u0061": 2}}]'],
    "malformed": [
        *[
            "",
            " ",
            "{'a': 1}",
            '{"a": 1',
            "[1,]",
            "NaN",
            "01",
            '"a\tb"',
            '"\\x"',
            "/**/1",
        ],
        *[
            "{} x",
            "{}{}",
            "1,2",
            "{}]",
            "{},0]",
            '{"a": 1, "a": 2} x',
            '{"a": 1, "a": NaN}',
        ],
    ],
}


def parse_texts(spark, texts, strict=False):
    return parse_documents(
        create_sequence_df(spark, texts, "text"), "text", "doc", strict
    )


def assert_extracted_values(spark, column, expected):
    assert (
        dict(collect_tuples(parse_texts(spark, expected).select("text", column)))
        == expected
    )


def test_parse_documents_assigns_parse_status(spark):
    expected = [
        (text, status, status == "valid")
        for status, texts in TEXTS_BY_PARSE_STATUS.items()
        for text in texts
    ]
    parsed_df = parse_texts(spark, [text for text, *_ in expected])
    assert_same_rows(
        parsed_df.select("text", "verdict", F.col("doc").isNotNull()), expected
    )


def test_parse_status_at_max_nesting_depth(spark):
    def nest_in_arrays(inner):
        return "[" * 999 + inner + "]" * 999

    expected = {
        f" {nest_in_arrays('[]')}\n": "valid",
        '{"a":' * 1000 + "1" + "}" * 1000: "valid",
        nest_in_arrays('{"a": 1, "a": 2}'): "duplicate_key",
        **dict.fromkeys(
            [
                nest_in_arrays("[]") + " x",
                nest_in_arrays("[]") + "]",
                nest_in_arrays("["),
            ],
            "malformed",
        ),
        json.dumps(["x" * 3000]) + "{}": "malformed",
    }
    assert_extracted_values(spark, "verdict", expected)


@pytest.mark.parametrize("verdict", ["malformed", "duplicate_key"])
def test_strict_parsing_raises_even_if_parsed_column_is_unused(spark, verdict):
    with pytest.raises(Exception, match=f"Invalid JSON document: {verdict}"):
        parse_texts(
            spark, ["{}", TEXTS_BY_PARSE_STATUS[verdict][0]], strict=True
        ).count()


def test_strict_parsing_accepts_null_input(spark):
    assert parse_texts(spark, ["{}", None], strict=True).count() == 2


def test_extract_text(spark):
    expected = {
        '{"a": ["\\u00e9"]}': "é",
        '{"a": [""]}': "",
        '{"a": [{"z": 1.5, "b": [true, null]}]}': '{"b":[true,null],"z":1.5}',
        **dict.fromkeys(
            ['{"a": [null]}', '{"a": []}', '{"a": "text"}', '{"A": [1]}', "3"], "-"
        ),
    }
    assert_extracted_values(spark, extract_text("doc", "$.a[0]", default="-"), expected)


def test_extract_integer(spark):
    expected = {
        "7": 7,
        "7.9": 7,
        "-7.9": -7,
        "1e2": 100,
        '"12"': 12,
        "2147483647.5": 2**31 - 1,
    }
    expected |= dict.fromkeys(
        ["true", '"1.5"', '"x"', "2147483648", "1e99", "[1]", "null"]
    )
    assert_extracted_values(spark, extract_integer("doc", "$"), expected)


def test_strict_extraction_raises_only_on_invalid_casts(spark):
    expected_statuses = dict.fromkeys(
        ["{}", "[1]", '{"a": null}', '{"A": 1}'], "absent"
    )
    expected_statuses |= dict.fromkeys(['{"a": -7.9}', '{"a": "+012"}'], "cast")
    expected_values = dict(zip(expected_statuses, [None] * 4 + [-7, 12]))
    uncastable_texts = [
        '{"a": 2147483648}',
        '{"a": "1.5"}',
        '{"a": ""}',
        '{"a": [1]}',
        '{"a": {}}',
    ]
    expected_statuses |= dict.fromkeys(uncastable_texts, "impossible")
    assert_extracted_values(
        spark, get_cast_status("doc", "$.a", "int"), expected_statuses
    )
    assert_extracted_values(
        spark, extract_typed("doc", "$.a", "int", strict=True), expected_values
    )
    assert_extracted_values(
        spark,
        extract_typed("doc", "$.a", "array<int>", strict=True),
        {uncastable_texts[3]: [1]},
    )
    for text in uncastable_texts:
        with pytest.raises(Exception, match=r"Can't read \$.a as int"):
            parse_texts(spark, [text]).select(
                extract_typed("doc", "$.a", "int", strict=True)
            ).collect()


def test_extract_strings(spark):
    expected = {
        '["a", 1, null, ["b"], "1", "a"]': ["a", "1", "a"],
        '"a"': None,
        "[]": [],
    }
    assert_extracted_values(spark, extract_strings("doc", "$"), expected)


def test_get_field_status(spark):
    expected = {
        "{}": "missing",
        "[]": "missing",
        '{"a": null}': "json_null",
        '{"a": ""}': "empty",
        '{"a": "null"}': "given",
        '{"a": 0}': "other",
    }
    assert_extracted_values(spark, get_field_status("doc", "$.a"), expected)


def test_find_paths_handles_deep_nesting(spark):
    depth = 300
    parsed_df = parse_texts(spark, ['{"k": [' * depth + "1, 2" + "]}" * depth]).where(
        "verdict = 'valid'"
    )
    numeric_paths_df = find_paths(parsed_df, "doc").where("kind = 'number'")
    assert collect_tuples(
        numeric_paths_df.select("path", "occurrences", "documents")
    ) == [("$" + ".k[*]" * depth, 2, 1)]


def test_flatten_widens_types_and_resolves_name_collisions(spark):
    documents = [
        {
            "n": 1,
            "x": 1,
            "mixed": 1,
            "on": True,
            "a": {"b": "c"},
            "rows": [{"v": [1]}, {"v": [2]}],
        },
        {
            "n": None,
            "x": 0.5,
            "mixed": "two",
            "a": {"b": "d"},
            "a.b": "e",
            "N": 2,
            "'\"": "q",
        },
        7,
    ]
    parsed_df = parse_texts(spark, map(json.dumps, documents))
    flat_df = flatten_documents(parsed_df, "doc", find_paths(parsed_df, "doc"), keep=[])
    columns = {
        name: (dtype, values)
        for (name, dtype), *values in zip(flat_df.dtypes, *collect_tuples(flat_df))
    }
    assert columns == {
        "n": ("bigint", [1, None, None]),
        "n_2": ("bigint", [None, 2, None]),
        "x": ("double", [1.0, 0.5, None]),
        "mixed": ("string", ["1", "two", None]),
        "on": ("boolean", [True, None, None]),
        "a_b": ("string", ["c", "d", None]),
        "a_b_2": ("string", [None, "e", None]),
        "rows_v": ("array<bigint>", [[1, 2], None, None]),
        "__": ("string", [None, "q", None]),
        "root": ("bigint", [None, None, 7]),
    }


def test_flatten_maps_each_value_to_one_column(spark):
    parsed_df = parse_texts(spark, ['{"a": {"b": 1}}', '{"a": "text"}', "null"])
    flat_df = flatten_documents(parsed_df, "doc", find_paths(parsed_df, "doc"), keep=[])
    assert (flat_df.columns, collect_tuples(flat_df)) == (
        ["a", "a_b"],
        [(None, 1), ("text", None), (None, None)],
    )


def test_flatten_creates_typed_columns_for_over_1000_paths(spark):
    parsed_df = parse_texts(
        spark, [json.dumps({f"key{n}": n for n in range(i, 1005, 3)}) for i in range(3)]
    )
    flat_df = flatten_documents(parsed_df, "doc", find_paths(parsed_df, "doc"), keep=[])
    assert dict(flat_df.dtypes) == {f"key{n}": "bigint" for n in range(1005)}
    assert collect_tuples(flat_df.select("key0", "key1004")) == [
        (0, None),
        (None, None),
        (None, 1004),
    ]


def test_flattened_profiles_match_sql_path_extraction(spark, folder):
    flat_df = queries.profile_auto_flatten(spark, folder)
    assert not any(
        dtype.startswith(("struct", "map", "variant")) for _, dtype in flat_df.dtypes
    )
    expected = run_sql(
        folder, f"SELECT doc_no, id, user_name, city FROM {sql.VALID_PROFILES}"
    )
    assert_same_rows(
        flat_df.select("doc_no", "id", "user_name", "user_address_city"), expected
    )


def test_flatten_profiles_handles_empty_input(spark, empty_folder):
    assert queries.profile_auto_flatten(spark, empty_folder).count() == 0


def test_json_to_variant_preserves_source_values(spark, folder):
    source_rows = collect_tuples(
        run_sql(folder, f"SELECT doc_no, id, json_str FROM {sql.VALID_PROFILES}")
    )
    variant_rows = collect_tuples(queries.json_to_variant(spark, folder))
    assert [(*key, json.loads(text)) for *key, text in sorted(variant_rows)] == [
        (*key, json.loads(text)) for *key, text in sorted(source_rows)
    ]
