"""Property checks: Spark expressions against plain Python on generated values."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from indicator_mart.functions.casts import lenient_double, lenient_int
from indicator_mart.functions.text import format_percent

finite = st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False)
tenths = st.integers(min_value=-100000, max_value=100000).map(lambda n: n / 100)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(finite, tenths), min_size=1, max_size=300))
def test_percent_text_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for r in df.select("x", format_percent(F.col("x")).alias("t")).collect():
        assert r.t == f"{r.x:.1f}%"


number_text = st.builds(
    lambda sign, whole, frac, exp, pad: f"{pad}{sign}{whole}{frac}{exp}{pad}",
    st.sampled_from(["", "-", "+"]),
    st.integers(min_value=0, max_value=10**12).map(str),
    st.one_of(st.just(""), st.integers(min_value=0, max_value=999).map(lambda n: f".{n}")),
    st.one_of(st.just(""), st.integers(min_value=-3, max_value=3).map(lambda n: f"e{n}")),
    st.sampled_from(["", " ", "  "]),
)


def _expected_int(text):
    value = Decimal(text.strip()).quantize(Decimal(1), rounding=ROUND_HALF_UP)
    return int(value) if -(2**31) <= value < 2**31 else None


@settings(max_examples=8, deadline=None)
@given(st.lists(number_text, min_size=1, max_size=300))
def test_number_casts_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    rows = df.select("x", lenient_double(F.col("x")).alias("d"), lenient_int(F.col("x")).alias("i")).collect()
    for r in rows:
        assert r.d == float(r.x.strip())
        assert r.i == _expected_int(r.x)
