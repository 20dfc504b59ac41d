from __future__ import annotations

import re
from datetime import date
from decimal import Decimal
from fractions import Fraction

from hypothesis import Phase, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import create_df
from tripledger.functions.money import mean_amount
from tripledger.functions.parsing import day_first_date, signed_amount, whole_number
from tripledger.functions.text import clean_header, content_digest, fold

NBSP = "\N{NO-BREAK SPACE}"


def read(spark, parser, cells) -> dict:
    df = create_df(spark, "cell string", [(cell,) for cell in cells]).repartition(1)
    return dict(df.select("cell", parser(F.col("cell"))).collect())


def test_integer_parsing(spark):
    cases = {
        "007": 7,
        " \t7\r\n": 7,
        "\v7\f": 7,
        "+7.": 7,
        "-0.5": 0,
        "12.7": 12,
        "-12.7": -12,
        "12." + "9" * 60: 12,
        "-.5": 0,
        "1e3": 1000,
        "3.000012E+09": 3_000_012_000,
        "12345e-2": 123,
        "0e99999999999": 0,
        "1e-99999999999": 0,
        "0" * 50 + "9007199254740993": 9007199254740993,
        "9223372036854775807.9": 2**63 - 1,
        "-9223372036854775808": -(2**63),
    }
    non_numeric = ["", " ", ".", "e3", "1e", "x", "12,0", "1 2", None]
    invalid_chars = ["7\x00", "7\x85", NBSP + "7", "٧"]
    too_large = ["9223372036854775808", "1e19", "1e2147483647"]
    cases |= dict.fromkeys(non_numeric + invalid_chars + too_large)
    assert read(spark, whole_number, cases) == cases


def test_signed_amount_parsing(spark):
    valid_cases = {
        "12,50": "12.50",
        " 12.5 ": "12.50",
        ",5": "0.50",
        "40,": "40",
        "2,5E2": "250",
        "1,005": "1.01",
        "-1,005": "-1.01",
        "1,00499999999999999999999": "1.00",
        "0,005": "0.01",
        "0e999": "0",
        "1e-2147483647": "0",
        "9999999999999999,99": "9999999999999999.99",
    }
    unparseable = ["1.234,56", "R$ 9,00", "inf", "NaN", "1d", "-", "", None]
    too_large = ["9999999999999999,995", "1e16", "1e2147483647", "9" * 400 + ",00"]
    cases = {cell: Decimal(value) for cell, value in valid_cases.items()}
    cases |= dict.fromkeys(unparseable + too_large)
    assert read(spark, signed_amount, cases) == cases


def test_thousands_separators_are_stripped_only_with_decimal_comma(spark):
    cases = {
        "1.234,56": Decimal("1234.56"),
        "12.50": Decimal("12.50"),
        "1.234.567": None,
    }
    assert read(spark, lambda cell: signed_amount(cell, thousands="."), cases) == cases


def parse_exact_number(text: str) -> Fraction | None:
    match = re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", text)
    return Fraction(Decimal(text)) if match else None


NUMBER_LIKE_PATTERN = r" ?[+-]?[0-9]{0,21}[.,]?[0-9]{0,21}(e[+-]?[0-9]{0,2})?[ .]?"


@hypothesis_settings(
    max_examples=10, deadline=None, derandomize=True, phases=[Phase.generate]
)
@given(
    st.lists(
        st.from_regex(NUMBER_LIKE_PATTERN, fullmatch=True), min_size=20, max_size=40
    )
)
def test_numeric_parsing_matches_exact_arithmetic(spark, cells):
    parsed = read(
        spark, lambda cell: F.struct(whole_number(cell), signed_amount(cell)), cells
    )
    for cell, (integer, amount) in parsed.items():
        number = parse_exact_number(cell)
        assert integer == (
            int(number) if number is not None and abs(number) < 2**63 else None
        )

        number = parse_exact_number(cell.replace(",", "."))
        cents = None if number is None else int(abs(number) * 100 + Fraction(1, 2))
        if cents is None or cents >= 10**18:
            assert amount is None
        else:
            assert amount * 100 == (-cents if number < 0 else cents)


def test_date_parsing(spark):
    cases = {
        "05/03/2025": date(2025, 3, 5),
        "5/3/2025": date(2025, 3, 5),
        "29/02/2024": date(2024, 2, 29),
        "10/10/1582": date(1582, 10, 10),
    }
    invalid_dates = [
        "31/02/2025",
        "29/02/1500",
        "00/01/2025",
        "01/13/2025",
        "01/01/0000",
    ]
    invalid_formats = [
        "05/03/25",
        "2025-03-05",
        "05/03/2025 10:00",
        " 05/03/2025",
        "05/03/2025\n",
        "",
    ]
    cases |= dict.fromkeys([*invalid_dates, *invalid_formats, None])
    assert read(spark, day_first_date, cases) == cases


def test_case_and_accent_folding(spark):
    cases = {
        f"{NBSP} SÃO João ": "sao joao",
        "AÇAÍ  Ñü": "acai  nu",
        "\tÅø": "\tåø",
        None: None,
    }
    assert read(spark, fold, cases) == cases


def test_header_cleaning(spark):
    cases = {
        f' "Valor{NBSP}diárias"{NBSP}\t': "Valor diárias",
        "\N{BYTE ORDER MARK}Nome": "Nome",
    }
    assert read(spark, clean_header, cases) == cases


def test_digest_distinguishes_nulls_and_cell_boundaries(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a", "null"),
        ('a","', ""),
        ("a", '","'),
    ]
    digests_df = create_df(spark, "a string, b string", pairs).select(
        content_digest(*map(F.col, "ab"))
    )
    assert digests_df.distinct().count() == len(pairs)


def test_mean_is_rounded_once(spark):
    cases = {
        ("120.01", 2): Decimal("60.01"),
        ("-120.01", 2): Decimal("-60.01"),
        ("100.00", 20_001): Decimal("0.00"),
        ("49999999999.99", 10**13): Decimal("0.00"),
        ("39999999999999999.96", 1): Decimal("39999999999999999.96"),
        ("1.00", 0): None,
    }
    df = create_df(
        spark,
        "total decimal(30,2), n bigint",
        [(Decimal(total), n) for total, n in cases],
    )
    means = df.select(mean_amount(F.col("total"), F.col("n"))).collect()
    assert [mean for (mean,) in means] == list(cases.values())
