import sys
from datetime import date

import pytest
from pyspark.sql import functions as F

from starforge.functions.nulls import NULL_MARKERS, is_missing, null_if_marker
from starforge.functions.parsing import parse_as, parse_date, parse_date_day_first
from starforge.functions.predicates import (
    differs_or_null,
    not_equal_or_null,
    matches_fully,
)
from starforge.functions.text import (
    WHITESPACE,
    capitalize,
    collapse_whitespace,
    strip,
    title_case,
)
from starforge.functions.values import (
    clip_lower,
    to_indicator,
    map_values_or_default,
    map_values,
)
from starforge.schemas import DOUBLE, INT
from starforge.session import session_settings
from tests.support import assert_rows_equal, make_df


def assert_column_mapping(spark, column_fn, expected: dict, data_type: str = "string"):
    df = make_df(spark, f"value {data_type}", *((value,) for value in expected))
    assert dict(df.select("value", column_fn(F.col("value"))).collect()) == expected


def test_whitespace_constant_matches_unicode_whitespace():
    assert set(WHITESPACE) == set(filter(str.isspace, map(chr, range(sys.maxunicode))))


def test_strip_matches_python(spark):
    cores = ["", "a", "a b", "à", "~x~", "😀", "\x00", "\N{ZERO WIDTH SPACE}"]
    texts = [
        template.format(core=core, space=space)
        for core in cores
        for space in WHITESPACE
        for template in (
            "{core}",
            "{space}{core}",
            "{core}{space}",
            " {space}{core}{space} ",
        )
    ]
    assert_column_mapping(
        spark, strip, {text: text.strip() for text in texts} | {None: None}
    )


def test_case_conversion_matches_python(spark):
    texts = [
        "",
        "mid-term",
        "2nd TRY",
        "tutor's viva",
        "a_b",
        "éPREUVE",
        "x😀y",
        "課題ab",
        "ΩΣ ΟΔΟΣ",
    ]
    assert_column_mapping(
        spark, title_case, {text: text.title() for text in texts} | {None: None}
    )
    assert_column_mapping(
        spark, capitalize, {text: text.capitalize() for text in texts} | {None: None}
    )


def test_title_case_handles_letters_whose_titlecase_differs_from_uppercase(spark):
    letters = [
        char for char in map(chr, range(sys.maxunicode)) if char.title() != char.upper()
    ]
    texts = [f"{letter}A-x{letter}" for letter in letters]
    assert {"ß", "ǆ", "ﬁ"} <= set(letters)
    assert_column_mapping(spark, title_case, {text: text.title() for text in texts})


def test_collapses_consecutive_whitespace(spark):
    assert_column_mapping(
        spark, collapse_whitespace, {"a \t\N{NO-BREAK SPACE}b\nc": "a b c"}
    )


def test_null_markers_require_exact_case_sensitive_match(spark):
    unchanged = {text: text for text in (" nan", "NAN", "none", "N/A ", " ")}
    assert_column_mapping(
        spark, null_if_marker, dict.fromkeys(NULL_MARKERS) | unchanged
    )
    assert_column_mapping(
        spark, is_missing, {None: True, "": True, "NA": True, " ": False}
    )


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {
            "spark.sql.ansi.enabled": "false",
            "spark.sql.legacy.timeParserPolicy": "EXCEPTION",
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
        },
    ],
)
def test_date_parsing_is_strict_regardless_of_session_config(spark, settings):
    valid = {"2020-02-29": date(2020, 2, 29), "2020-03-01 23:59:59": date(2020, 3, 1)}
    invalid = [
        "2021-02-29",
        "2020-1-5",
        "2020-01",
        "0000-01-01",
        " 2020-01-05",
        "2020-01-05\n",
        None,
    ]
    invalid += [
        "2020-01-05 24:00:00",
        "2020-01-05T10:00:00",
        "2020-01-0\N{FULLWIDTH DIGIT FOUR}",
    ]
    day_first = {"3/2/2001": date(2001, 2, 3), "03/02/2001": date(2001, 2, 3)}
    invalid += ["31/02/2000", "07/19/2002", "3/2/01", "1/1/0000"]
    with session_settings(spark, settings):
        assert_column_mapping(
            spark, parse_date, valid | dict.fromkeys([*invalid, *day_first])
        )
        assert_column_mapping(
            spark, parse_date_day_first, valid | day_first | dict.fromkeys(invalid)
        )


def test_number_parsing_is_strict(spark):
    int_cases = {"24": 24, "24.0": 24, "-3": -3} | dict.fromkeys(
        ["24.5", " 24", "1e2", "3000000000"]
    )
    assert_column_mapping(spark, lambda col: parse_as(col, INT), int_cases)
    double_cases = {"3.5": 3.5, "4": 4.0, "5.0E-4": 0.0005} | dict.fromkeys(
        ["1d", "inf", "NaN", "."]
    )
    assert_column_mapping(spark, lambda col: parse_as(col, DOUBLE), double_cases)


def test_unmapped_values_pass_through_or_use_default(spark):
    mapping = {"P": "PRESENT"}
    expected_passthrough = {"P": "PRESENT", "p": "p", None: None}
    assert_column_mapping(
        spark, lambda col: map_values(col, mapping), expected_passthrough
    )
    expected_with_default = {"P": "PRESENT", "p": "?", None: "?"}
    assert_column_mapping(
        spark,
        lambda col: map_values_or_default(col, mapping, "?"),
        expected_with_default,
    )


def test_clip_lower_preserves_null_and_indicator_maps_null_to_zero(spark):
    assert_column_mapping(
        spark, lambda col: clip_lower(col, 0), {-1: 0, 5: 5, None: None}, "int"
    )
    assert_column_mapping(
        spark, lambda col: to_indicator(col > 0), {0: 0, 5: 1, None: 0}, "int"
    )


def test_inequality_predicates_keep_nulls(spark):
    assert_column_mapping(
        spark,
        lambda col: not_equal_or_null(col, 0),
        {0: False, -1: True, None: True},
        "int",
    )
    pairs_df = make_df(spark, "a int, b int", (1, 1), (1, 2), (1, None), (None, None))
    filtered_df = pairs_df.filter(differs_or_null(F.col("a"), F.col("b")))
    assert_rows_equal(filtered_df, [(1, 2), (1, None), (None, None)])


def test_matches_fully_is_anchored_and_accepts_unicode_digits(spark):
    expected = {
        "SEM1": True,
        "SEM\N{FULLWIDTH DIGIT FOUR}": True,
        "xSEM1": False,
        "SEM1\n": False,
    }
    assert_column_mapping(spark, lambda col: matches_fully(col, r"SEM\d"), expected)
