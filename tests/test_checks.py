"""Each check kind on clean rows (no violation) and on deliberately broken rows."""

from __future__ import annotations

import datetime as dt

from fundmart.quality import checks as C

SCHEMA = "k string, cnpj string, ticker string, price double, hi double, lo double, d date"


def rows_of(df):
    return {(r["rule_id"], r["bad_value"]): r["rows"] for r in df.collect()}


def test_checks_on_clean_and_broken_rows(spark):
    day = dt.date(2024, 1, 2)
    clean = spark.createDataFrame(
        [("a", "12345678901234", "ABCD11", 1.0, 2.0, 1.0, day), ("b", "22345678901234", "EFGH11", 0.0, 2.0, 2.0, day)],
        SCHEMA,
    )
    # Broken on purpose: NULL key, repeated key, short cnpj, lower-case and padded tickers,
    # negative price, inverted high/low.
    broken = spark.createDataFrame(
        [
            ("a", "1234", "abcd11", -1.0, 1.0, 2.0, day),
            ("a", "12345678901234", "ABCD11 ", 5.0, 2.0, 1.0, day),
            (None, "12345678901234\n", "ABCD11", None, None, 1.0, None),
        ],
        SCHEMA,
    )
    rules = [
        C.Rule(1, "m", C.NOT_NULL, "k"),
        C.Rule(2, "m", C.UNIQUE, "k"),
        C.Rule(3, "m", C.UNIQUE_COMBINATION, None, columns=("k", "d")),
        C.Rule(4, "m", C.ACCEPTED_VALUES, "k", accepted_values=("a", "b")),
        C.Rule(5, "m", C.REGEX, "cnpj", pattern="^[0-9]{14}$"),
        C.Rule(6, "m", C.LENGTH, "cnpj", expected_length=14),
        C.Rule(7, "m", C.BETWEEN, "price", min_value=0.0, strict=False),
        C.Rule(8, "m", C.BETWEEN, "price", min_value=0.0, strict=True),
        C.Rule(9, "m", C.COLUMN_PAIR, None, columns=("hi", "lo")),
        C.Rule(10, "m", C.NON_NEGATIVE, "price"),
        C.Rule(11, "m", C.REGEX, "ticker", pattern="^[A-Z0-9]{4,8}$"),
        C.Rule(12, "m", C.NOT_NULL, None),
    ]
    assert rows_of(C.model_violations(clean, rules)) == {(8, None): 1}
    got = rows_of(C.model_violations(broken, rules))
    assert got == {
        (1, None): 1,
        (2, "a"): 2,
        (3, "a|2024-01-02"): 2,
        (5, "1234"): 1,
        (5, "12345678901234\n"): 1,
        (6, "1234"): 1,
        (6, "12345678901234\n"): 1,
        (7, None): 1,
        (8, None): 1,
        (9, None): 1,
        (10, None): 1,
        (11, "abcd11"): 1,
        (11, "ABCD11 "): 1,
    }


def test_combinations_with_separators_inside_differ(spark):
    df = spark.createDataFrame([("a|b", "c"), ("a", "b|c"), (None, "x"), ("NULL", "x"), ("r", "s"), ("r", "s")], "k string, l string")
    rule = C.Rule(1, "m", C.UNIQUE_COMBINATION, None, columns=("k", "l"))
    assert rows_of(C.model_violations(df, [rule])) == {(1, "r|s"): 2}


def test_pattern_holds_for_the_whole_value(spark):
    df = spark.createDataFrame([("a",), ("b",), ("ax",), ("xb",)], "k string")
    rule = C.Rule(1, "m", C.REGEX, "k", pattern="^a|b$")
    assert rows_of(C.model_violations(df, [rule])) == {(1, "ax"): 1, (1, "xb"): 1}


def test_column_names_match_whole_parts(spark):
    catalog = C.column_catalog(spark, {"m": ("net_valor", "valores", "valor", "data_base", "metadata")})
    got = {(r["column_name"], r["word"]) for r in C.check_column_names(catalog, ["valor", "data"]).collect()}
    assert got == {("net_valor", "valor"), ("valor", "valor"), ("data_base", "data")}


def test_backfill_check(spark):
    q = spark.createDataFrame(
        [("1", dt.date(2024, 1, 1), None), ("2", dt.date(2024, 1, 1), None), ("3", dt.date(2024, 1, 1), 5.0)],
        "cnpj string, quarter_start date, net_worth double",
    )
    m = spark.createDataFrame(
        [("1", dt.date(2024, 3, 1), 7.0), ("2", dt.date(2024, 4, 1), 7.0), ("3", dt.date(2024, 2, 1), 7.0)],
        "cnpj string, month_start date, net_worth double",
    )
    got = [(r["cnpj"], r["quarter_start"]) for r in C.check_backfill_complete(q, m).collect()]
    assert got == [("1", dt.date(2024, 1, 1))]
