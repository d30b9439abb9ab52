"""City normalization against a plain-Python statement of the rule."""

import re
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketfold.functions.text import MISSING_VALUE_TOKENS, normalize_city, null_if_missing

SPECIAL = {"ß": "ss", "æ": "ae", "œ": "oe", "ø": "o", "ł": "l", "đ": "d"}


def brute_force(text: str) -> str:
    s = text.lower()
    s = "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c))
    for k, v in SPECIAL.items():
        s = s.replace(k, v)
    return re.sub(r"[^a-z0-9]+", " ", s).strip()


HAND_CASES = [
    ("SÃO  Paulo", "sao paulo"),
    (unicodedata.normalize("NFD", "SÃO  Paulo"), "sao paulo"),
    ("Santa Bárbara d'Oeste", "santa barbara d oeste"),
    ("mogi-guaçu", "mogi guacu"),
    ("Straße 7", "strasse 7"),
    ("***", ""),
    ("  monte  alegria  da  serra ", "monte alegria da serra"),
    ("rio de janeiro / rj", "rio de janeiro rj"),
    ("Œuvre Ærø Łódź Đakovo", "oeuvre aero lodz dakovo"),
    ("BRASÍLIA", "brasilia"),
]


def _normalize_all(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "city string")
    return [r[0] for r in df.select(normalize_city("city")).collect()]


def test_hand_cases(spark):
    got = _normalize_all(spark, [a for a, _ in HAND_CASES])
    assert got == [b for _, b in HAND_CASES]


def test_null_stays_null(spark):
    df = spark.createDataFrame([(None,)], "city string")
    assert df.select(normalize_city("city")).first()[0] is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_brute_force_on_every_spelling(spark, data_dir, odd_dir, folder):
    base = odd_dir if folder == "odd" else f"{data_dir}/{folder}"
    cities = set()
    for table, col in [("shop_customers", "customer_city"), ("shop_sellers", "seller_city"), ("geo_points", "geolocation_city")]:
        rows = spark.read.parquet(f"{base}/{table}.parquet").select(col).distinct().collect()
        cities |= {r[0] for r in rows if r[0] is not None}
    cities = sorted(cities)
    got = _normalize_all(spark, cities)
    expected = [brute_force(c) for c in cities]
    mismatches = [(c, g, e) for c, g, e in zip(cities, got, expected) if g != e]
    assert not mismatches, mismatches[:5]


def test_laws(spark):
    values = [a for a, _ in HAND_CASES] + ["Ação/Ñandú -- 12", "ÉÈÊË àâä ÿ"]
    once = _normalize_all(spark, values)
    twice = _normalize_all(spark, once)
    assert once == twice
    for s in once:
        assert re.fullmatch(r"([a-z0-9]+( [a-z0-9]+)*)?", s), s


def test_missing_tokens(spark):
    df = spark.createDataFrame([(t,) for t in MISSING_VALUE_TOKENS] + [(" ",), ("-",), ("na",), ("Na",)], "v string")
    out = [r[0] for r in df.select(null_if_missing("v")).collect()]
    assert out[: len(MISSING_VALUE_TOKENS)] == [None] * len(MISSING_VALUE_TOKENS)
    assert out[len(MISSING_VALUE_TOKENS):] == [" ", "-", "na", "Na"]
    assert df.where(F.col("v") == "").count() == 1

LATINISH = st.text(
    alphabet=st.one_of(
        st.characters(min_codepoint=0x20, max_codepoint=0x24F),
        st.sampled_from(list("ßæœøłđ̧́̃ \t-/'")),
    ),
    max_size=30,
)


@settings(max_examples=4, deadline=None)
@given(st.lists(LATINISH, min_size=50, max_size=200))
def test_property_matches_brute_force(spark, values):
    got = _normalize_all(spark, values)
    assert got == [brute_force(v) for v in values]
    assert _normalize_all(spark, got) == got


def test_every_latin_letter_matches_brute_force(spark):
    letters = [chr(c) for lo, hi in ((0x20, 0x24F), (0x1E00, 0x1EFF)) for c in range(lo, hi + 1)]
    values = letters + [f"a{x}b" for x in letters] + [unicodedata.normalize("NFD", x) for x in letters]
    got = _normalize_all(spark, values)
    mismatches = [(v, g, brute_force(v)) for v, g in zip(values, got) if g != brute_force(v)]
    assert not mismatches, mismatches[:10]
