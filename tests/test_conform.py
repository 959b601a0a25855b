import uuid
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerlift.functions.names import deduplicate_names
from ledgerlift.operators.conform import TypeRules, conform, find_unparseable_values
from ledgerlift.plans.batches import conform_fetched_rows
from tests.comparison import assert_same_rows, rows_of


@pytest.mark.parametrize(
    ("names", "expected"),
    [
        (["A", "B", "A", "A", "C"], ["A", "B", "A_1", "A_2", "C"]),
        (["A", "A", "A_1"], ["A", "A_1", "A_1_1"]),
        (["A", "A_1", "A"], ["A", "A_1", "A_2"]),
        (["A", "a"], ["A", "a_1"]),
    ],
)
def test_duplicate_names_get_lowest_unused_suffix(names, expected):
    assert deduplicate_names(names) == expected


@given(st.lists(st.sampled_from(["a", "A", "a_1", "A_2", "a_1_1", "b"])))
def test_deduplicate_names_returns_unique_names_and_is_idempotent(names):
    result = deduplicate_names(names)
    assert len({name.lower() for name in result}) == len(names)
    assert deduplicate_names(result) == result


def test_target_types_depend_on_column_names_not_values(spark):
    names = ["ID", "Datum", "Datum", "Kc", "Kc_2024", "Kc_1_1", "pocet", "Sleva"]
    conformed_df = conform(
        spark.range(1).selectExpr(*(f"id AS {name}" for name in names))
    )
    assert conformed_df.dtypes == [
        ("ID", "string"),
        ("Datum", "timestamp_ntz"),
        ("Datum_1", "timestamp_ntz"),
        ("Kc", "double"),
        ("Kc_2024", "double"),
        ("Kc_1_1", "string"),
        ("pocet", "string"),
        ("Sleva", "string"),
    ]


def test_casts_to_canonical_strings_and_preserves_nulls(table):
    guid = uuid.uuid4()
    dst_transition = datetime(2025, 3, 30, 2, 30, 1, 999_999)
    df = table(
        "a binary, b binary, c decimal(19,4), d boolean, e date, f timestamp_ntz, g int, h double",
        (
            guid.bytes_le,
            b"\x0a\xff",
            Decimal("-3"),
            True,
            date(2025, 1, 5),
            dst_transition,
            5,
            2.5,
        ),
        (None, b"", Decimal("0.5"), False, None, None, None, float("nan")),
    )
    assert rows_of(conform(df)) == [
        (
            str(guid),
            "0aff",
            "-3.0000",
            "True",
            "2025-01-05",
            "2025-03-30 02:30:01",
            "5",
            "2.5",
        ),
        (None, "", "0.5000", "False", None, None, None, None),
    ]


def test_numbers_are_parsed_strictly(table):
    valid_cases = {" 3.0 ": 3.0, "7.": 7.0, ".5": 0.5, "+4": 4.0, "-1E3": -1000.0}
    invalid_cases = dict.fromkeys(
        ["1,5", "", "NaN", "Infinity", "1e999", "1d", "0x1p3", "1_000"]
    )
    expected = list((valid_cases | invalid_cases).items())
    df = table("raw string, Kc string", *((text, text) for text, _ in expected))
    assert rows_of(conform(df)) == expected


def test_dates_are_parsed_strictly_unless_formats_are_configured(table):
    df = table(
        "Datum string", ("2025-01-15",), ("2025-02-30",), ("2025",), ("16.01.2025",)
    )
    assert rows_of(conform(df)) == [(datetime(2025, 1, 15),), (None,), (None,), (None,)]
    lenient_rules = TypeRules(time_formats=("dd.MM.yyyy",))
    assert rows_of(conform(df, lenient_rules))[-1] == (datetime(2025, 1, 16),)


def test_custom_format_preserves_timestamp_in_dst_gap(table):
    rules = TypeRules(time_formats=("dd.MM.yyyy HH:mm",))
    conformed_df = conform(table("Datum string", ("30.03.2025 02:30",)), rules)
    assert rows_of(conformed_df) == [(datetime(2025, 3, 30, 2, 30),)]


def test_unsupported_casts_return_null_and_special_column_names_are_preserved(spark):
    df = spark.sql(
        "SELECT current_date() AS Kc, 7 AS Datum, array(1) AS `a.b`, NULL AS `c``d`, true AS Cena"
    )
    conformed_df = conform(df)
    assert conformed_df.columns == ["Kc", "Datum", "a.b", "c`d", "Cena"]
    assert rows_of(conformed_df) == [(None, None, "[1]", None, 1.0)]


def test_conform_is_idempotent(spark, awkward_dir):
    conformed_df = conform_fetched_rows(spark, awkward_dir)
    assert_same_rows(conform(conformed_df), rows_of(conformed_df))


def test_unparseable_values_are_reported_untrimmed(table):
    df = table(
        "n int, Datum string, Kc string, Pozn string",
        (1, " x ", "1", "x"),
        (2, None, "", ""),
    )
    assert_same_rows(
        find_unparseable_values(df, ["n"]), [(1, "Datum", " x "), (2, "Kc", "")]
    )
    assert find_unparseable_values(df.select("n", "Pozn"), ["n"]).isEmpty()
