from datetime import date, datetime, timezone
from fractions import Fraction

import pytest

from lotwatch.functions.numbers import fraction_sort_key
from lotwatch.functions.parsing import PARSERS, parse_uuid
from lotwatch.functions.sql import literal, quoted
from lotwatch.functions.text import normalise_text
from lotwatch.sources.literals import create_literal_df


def utc_datetime(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def evaluate_expression(spark, texts, expression):
    df = create_literal_df(spark, [[text] for text in texts], "text string").selectExpr(
        "text", expression
    )
    return dict(zip(*df.toArrow().to_pydict().values()))


# The unparseable values are synthetic test data.
@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            "int",
            {"7": 7, "+007": 7, "-2147483648": -(2**31)},
            ["2147483648", "1.0", "1e3", "٣", "", "7\n", "-"],
        ),
        (
            "double",
            {"1.": 1.0, ".5": 0.5, "-2E-1": -0.2},
            ["1,5", "NaN", "Infinity", "1e999", "1d", "0x1p3", "."],
        ),
        (
            "date",
            {"2020-02-29": date(2020, 2, 29)},
            ["2021-02-29", "2020-2-9", "2020-02-09T00", "0000-01-01", "2020"],
        ),
        (
            "boolean",
            {"YES": True, "On": True, "t": True, "0": False, "off": False},
            ["tru", "2", "sí", ""],
        ),
        (
            "timestamp",
            {
                "2020-01-01T00:00:00Z": utc_datetime(2020, 1, 1),
                "2020-01-01 18:30:00.25-06:00": utc_datetime(
                    2020, 1, 2, 0, 30, 0, 250000
                ),
                "2020-01-01T00:00:00-00:30": utc_datetime(2020, 1, 1, 0, 30),
                "2020-01-01T23:00:00.123456789+23:00": utc_datetime(
                    2020, 1, 1, 0, 0, 0, 123456
                ),
            },
            [
                "2020-01-01T00:00:00",
                "2020-01-01T24:00:00Z",
                "2020-02-30T00:00:00Z",
                "2020-01-01T00:00Z",
                "now",
            ],
        ),
    ],
)
def test_parsers_accept_only_valid_formats(spark, kind, readable, unreadable):
    assert evaluate_expression(
        spark, [*readable, *unreadable], PARSERS[kind]("text")
    ) == readable | dict.fromkeys(unreadable)


def test_parse_uuid_validates_and_lowercases(spark):
    raw_uuid = "0A1B2C3D-0000-4000-8000-ABCDEFABCDEF"
    assert evaluate_expression(
        spark, [raw_uuid, raw_uuid[1:], f" {raw_uuid}"], parse_uuid("text")
    ) == {
        raw_uuid: raw_uuid.lower(),
        raw_uuid[1:]: None,
        f" {raw_uuid}": None,
    }


def test_normalise_text_ignores_case_accents_width_and_punctuation(spark):
    texts = [
        "Franco húmedo",
        "FRANCO-HUMEDO",
        "ｆｒａｎｃｏ húmedo",
        "straße ½",
        " - ",
        None,
    ]
    df = create_literal_df(spark, [[text] for text in texts], "text string")
    normalised = dict(df.select("text", normalise_text("text")).collect())
    assert [normalised[text] for text in texts] == ["FRANCOHUMEDO"] * 3 + [
        "STRASSE12",
        None,
        None,
    ]


def test_fractions_sort_exactly_beyond_double_precision(spark):
    large_int = 10**13
    fractions = [
        (large_int - 1, large_int),
        (large_int - 2, large_int - 1),
        (large_int, large_int + 1),
        (1, 3),
        (0, 5),
        (4, 4),
    ]
    assert len({numerator / denominator for numerator, denominator in fractions}) < len(
        fractions
    )
    keyed_df = create_literal_df(spark, fractions, "a bigint, b bigint").selectExpr(
        "*", f"{fraction_sort_key('a', 'b')} AS key"
    )
    assert [row[:2] for row in keyed_df.orderBy("key").collect()] == sorted(
        fractions, key=lambda pair: Fraction(*pair)
    )


def test_identifiers_and_literals_escape_special_characters(spark):
    text = "it's a.b `c` \\n"
    assert spark.sql(f"SELECT {literal(text)} AS {quoted(text)}").first().asDict() == {
        text: text
    }
