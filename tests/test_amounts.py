"""Exact wide-integer arithmetic: edge cases and a property check against Python ints."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerloom.functions.amounts import Limbs, canonical, order_of, require_digits

M = 2 ** 256 - 1


def summed(spark, pairs):
    """pairs: (key, value text, sign) -> {key: balance text}."""
    df = spark.createDataFrame(pairs, "k string, value string, sign int")
    return {r["k"]: r["balance"] for r in Limbs.holding((df, "value")).total(df, ("k",)).collect()}


def test_edge_cases(spark):
    out = summed(spark, [
        ("a", str(M), 1), ("a", str(M), 1), ("a", "5", -1),
        ("b", str(M), 1), ("b", str(M), -1),
        ("c", str(10 ** 26 - 1), 1), ("c", "1", 1),
        ("d", "1", 1), ("d", str(10 ** 52), -1),
        ("e", "00012", 1),
        ("f", "12345678901234567890123456789012345678", -1),
    ])
    assert out["a"] == "231584178474632390847141970017375815706539969331281128078915168015826259279865"
    assert out["b"] == "0"
    assert out["c"] == str(10 ** 26)
    assert out["d"] == str(1 - 10 ** 52)
    assert out["e"] == "12"
    assert out["f"] == "-12345678901234567890123456789012345678"


def test_seventy_nine_digit_balance_survives(spark):
    out = summed(spark, [("a", str(M), 1)] * 10)
    assert out["a"] == str(10 * M) and len(out["a"]) == 79
    again = summed(spark, [("a", out["a"], 1), ("a", "1", -1)])
    assert again["a"] == str(10 * M - 1)


@pytest.mark.parametrize("bad", ["1.5", "1e3", "0x10", "", " 1", "-1", "12345678901234567890\n"])
def test_malformed_amount_fails(spark, bad):
    df = spark.createDataFrame([(bad,)], "v string").select(require_digits(F.col("v")).alias("v"))
    with pytest.raises(PySparkException):
        df.collect()


def test_null_passes_validation(spark):
    df = spark.createDataFrame([(None,)], "v string").select(require_digits(F.col("v")).alias("v"))
    assert df.collect()[0]["v"] is None


def test_canonical_signed_text(spark):
    df = spark.createDataFrame([("-007",), ("-0",), ("000",), ("42",)], "v string")
    assert [r[0] for r in df.select(canonical(F.col("v"))).collect()] == ["-7", "0", "0", "42"]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("abc"), st.integers(0, M), st.sampled_from([1, -1])),
                min_size=1, max_size=40))
def test_sums_match_python_integers(spark, legs):
    expected = {}
    for k, v, s in legs:
        expected[k] = expected.get(k, 0) + s * v
    got = summed(spark, [(k, str(v), s) for k, v, s in legs])
    assert got == {k: str(v) for k, v in expected.items()}


@pytest.mark.parametrize("value", [
    -1, -(10 ** 18), -(10 ** 18) + 1, -(10 ** 18) - 1, -(10 ** 36), -(10 ** 36) - 1, -(10 ** 72),
    -(10 ** 72) + 1, -(10 ** 72) - 10 ** 18, -(10 ** 89) + 1, -(2 ** 256 - 1) * 7, 10 ** 72 - 1, 0,
])
def test_limb_boundaries_render_exactly(spark, value):
    """A sum landing on or next to a limb boundary, reached as credit minus debit."""
    credit, debit = (value, 0) if value >= 0 else (0, -value)
    out = summed(spark, [("k", str(credit), 1), ("k", str(debit), -1)])
    assert out["k"] == str(value)


def test_sum_may_outgrow_its_amounts(spark):
    assert summed(spark, [("k", "9" * 90, 1), ("k", "1", 1)])["k"] == "1" + "0" * 90
    assert summed(spark, [("k", "0" * 200 + "5", 1)])["k"] == "5"


@pytest.mark.parametrize("digits", [91, 200, 1000])
def test_amounts_of_any_length(spark, digits):
    long = int("7" * digits)
    out = summed(spark, [("k", str(long), 1), ("k", str(long), 1), ("k", "3", -1), ("d", str(long), -1)])
    assert out == {"k": str(2 * long - 3), "d": str(-long)}
    assert summed(spark, [("k", out["k"], 1), ("k", "3", 1)])["k"] == str(2 * long)


def test_limbs_fit_the_amounts(spark):
    count = lambda *texts: Limbs.holding((spark.createDataFrame([(t,) for t in texts], "v string"), "v")).count
    assert (count("0" * 300 + "1"), count("9" * 37), count("1 " * 100), count(None), count()) == (2, 3, 2, 2, 2)


def test_order_of_balances(spark):
    values = [0, 5, 10, -5, -10, -9, 10 ** 100, -(10 ** 100), 99, 100]
    df = spark.createDataFrame([(str(v),) for v in values], "v string")
    assert [int(r[0]) for r in df.orderBy(*order_of(F.col("v"))).collect()] == sorted(values)
