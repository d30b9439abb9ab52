"""Coercion of text and typed source columns to the declared types."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from marketfold import schemas as K
from marketfold.functions.typing import type_column


def _typed(spark, values, ddl, kind):
    df = spark.createDataFrame([(v,) for v in values], f"v {ddl}")
    tc = type_column(df, "v", kind)
    return [(r[0], r[1], r[2]) for r in df.select(tc.value, tc.present, tc.violation).collect()]


def test_whole_numbers_from_text_and_float(spark):
    assert _typed(spark, ["01037", "2.0", "2.5", "abc", "NA", None, "99999999999"], "string", K.INT) == [
        (1037, True, False),
        (2, True, False),
        (None, True, True),
        (None, True, True),
        (None, False, False),
        (None, False, False),
        (None, True, True),
    ]
    assert [r[0] for r in _typed(spark, [268.0, None], "double", K.INT)] == [268, None]
    assert _typed(spark, [40000.0], "double", K.SMALLINT) == [(None, True, True)]


def test_money_rounds_half_away_from_zero(spark):
    got = _typed(spark, ["2.675", "-2.675", "0.005", "123456789.00", "99999999.994"], "string", K.MONEY)
    assert [g[0] for g in got] == [Decimal("2.68"), Decimal("-2.68"), Decimal("0.01"), None, Decimal("99999999.99")]
    assert [g[2] for g in got] == [False, False, False, True, False]


def test_numbers_are_read_in_plain_notation_and_rounded_once(spark):
    got = _typed(spark, ["123d", "12f", "0x10p0", " 7 ", "1.2E3"], "string", K.INT)
    assert [g[0] for g in got] == [None, None, None, 7, 1200]
    assert _typed(spark, ["0.00499999999999"], "string", K.MONEY)[0][0] == Decimal("0.00")


def test_state_codes(spark):
    got = _typed(spark, ["SP", "sp", "S", "SP ", "SPX", " S"], "string", K.CHAR2)
    assert [g[0] for g in got] == ["SP", "sp", "S ", "SP", None, " S"]
    assert [g[2] for g in got] == [False, False, False, False, True, False]


def test_timestamps_and_dates(spark):
    got = _typed(spark, ["2021-01-02 03:04:05", "not a time"], "string", K.TIMESTAMP)
    assert str(got[0][0]) == "2021-01-02 03:04:05" and got[1] == (None, True, True)
    df = spark.createDataFrame([("2021-01-02 23:59:59",)], "v string").select(F.col("v").cast("timestamp_ntz").alias("v"))
    tc = type_column(df, "v", K.DATE)
    assert str(df.select(tc.value).first()[0]) == "2021-01-02"


def test_doubles_reject_non_finite(spark):
    got = _typed(spark, [1.5, float("inf"), float("nan")], "double", K.DOUBLE)
    assert [g[2] for g in got] == [False, True, True]


@settings(max_examples=4, deadline=None)
@given(
    st.lists(
        st.decimals(min_value=-(10**9), max_value=10**9, places=4, allow_nan=False, allow_infinity=False),
        min_size=20,
        max_size=100,
    )
)
def test_money_property(spark, values):
    got = _typed(spark, [format(v, "f") for v in values], "string", K.MONEY)
    for v, (value, present, bad) in zip(values, got):
        cents = v.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        if abs(cents) < 10**8:
            assert value == cents and not bad
        else:
            assert value is None and bad


@settings(max_examples=4, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=20, max_size=100))
def test_whole_number_property(spark, values):
    got = _typed(spark, values, "double", K.INT)
    for v, (value, present, bad) in zip(values, got):
        if float(v).is_integer():
            assert value == int(v) and not bad
        else:
            assert value is None and bad
