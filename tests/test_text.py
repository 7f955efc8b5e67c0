from pyspark.sql import functions as F

from relscope.functions import WHITESPACE, label_name, normalize_query, stringify, text_length


def test_whitespace_set_is_python_isspace():
    assert set(WHITESPACE) == {chr(c) for c in range(0x110000) if chr(c).isspace()}


def test_normalize_matches_python_lower_strip(spark):
    samples = [
        " \tWireless Charger\n",
        "　ΣΟΦΟΣ　",  # final sigma
        "İstanbul",  # dotted capital I lower-cases to two code points
        "two  inner  spaces",
        "",
        "  ",
        "emoji 😀 Case",
        None,
    ]
    df = spark.createDataFrame([(s,) for s in samples], "q string")
    got = [r.n for r in df.select(normalize_query("q").alias("n")).collect()]
    want = [None if s is None else s.lower().strip() for s in samples]
    assert got == want


def test_normalize_is_idempotent(spark):
    df = spark.createDataFrame([(" A\tB ",), ("\nx ",)], "q string")
    once = df.select(normalize_query("q").alias("q"))
    twice = once.select(normalize_query("q").alias("q"))
    assert once.collect() == twice.collect()


def test_text_length_counts_code_points(spark):
    df = spark.createDataFrame([("a😀",), ("",), (None,), (" \t",)], "q string")
    assert [r.n for r in df.select(text_length("q").alias("n")).collect()] == [2, 0, None, 2]


def test_stringify_and_label_name(spark):
    df = spark.createDataFrame([("E",), ("e",), ("E ",), ("",), (None,), ("I",)], "l string")
    out = df.select(stringify("l").alias("s"), label_name("l").alias("n")).collect()
    assert [r.s for r in out] == ["E", "e", "E ", "", "None", "I"]
    assert [r.n for r in out] == ["Exact", "e", "E ", "", None, "Irrelevant"]


def test_stringify_casts_non_text(spark):
    df = spark.createDataFrame([(1,), (None,)], "x bigint")
    assert [r.s for r in df.select(stringify(F.col("x")).alias("s")).collect()] == ["1", "None"]
