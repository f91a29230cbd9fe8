import decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from changelake.functions import decode_decimal, encode_decimal, parse_amount

VECTORS = [("Jw8=", "99.99"), ("/gw=", "-5.00"), ("AfvP", "1299.99"), ("AA==", "0.00"), ("fw==", "1.27"),
           ("AIA=", "1.28"), ("gA==", "-1.28"), ("AlQL4/8=", "99999999.99"), ("/av0HAE=", "-99999999.99"),
           ("99.99", None), ("12.50", None), ("", None), (None, None),
           # wider than 8 bytes: pure sign extension fits, anything else does not
           ("AAAAAAAAAAAAAAAAAAAAAAAAJw8=", "99.99"), ("f////////////////w==", None),
           # fits 64 bits but not DECIMAL(10,2)
           ("f/////////8=", None)]


def test_decode_decimal_vectors(spark):
    df = spark.createDataFrame([(t,) for t, _ in VECTORS], "t string")
    got = [r[0] for r in df.select(decode_decimal("t")).collect()]
    want = [None if v is None else decimal.Decimal(v) for _, v in VECTORS]
    assert got == want


def test_encode_decimal_fewest_bytes(spark):
    vals = ["0.00", "99.99", "-5.00", "1.27", "1.28", "-1.28", "-0.01", "1299.99", "99999999.99", "-99999999.99"]
    df = spark.createDataFrame([(decimal.Decimal(v),) for v in vals], "d decimal(10,2)")
    got = [r[0] for r in df.select(encode_decimal("d")).collect()]
    assert got == ["AA==", "Jw8=", "/gw=", "fw==", "AIA=", "gA==", "/w==", "AfvP", "AlQL4/8=", "/av0HAE="]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.decimals(min_value=-99999999, max_value=99999999, places=2, allow_nan=False), min_size=1,
                max_size=40))
def test_decode_inverts_encode(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "d decimal(10,2)")
    back = df.select("d", decode_decimal(encode_decimal("d")).alias("b")).collect()
    assert all(r["d"] == r["b"] for r in back)


def test_parse_amount(spark):
    cases = [("145.32", 145.32), (" 12.50", 12.5), ("12,50", None), ("", None), (None, None), ("-3", -3.0),
             ("1e5", None), ("\t7.10\n", 7.1)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    assert [r[0] for r in df.select(parse_amount("t")).collect()] == [v for _, v in cases]


def test_no_python_udf_in_decoding_plan(spark):
    df = spark.createDataFrame([("Jw8=",)], "t string").select(decode_decimal("t"), encode_decimal(F.lit(1)))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
