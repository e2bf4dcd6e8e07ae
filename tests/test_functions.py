import math

import pytest
from pyspark.sql import functions as F

from eventide.functions.readings import reading_text, with_reading
from eventide.functions.text import java_double_text, split_words, utf8_text
from eventide.operators.ingest import BadRecordError, parse_integers, require_valid


def parse_rows(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
    return {r.i: r for r in with_reading(df, "v").collect()}


def test_reading_parse_accepts_and_rejects(spark):
    # Reading lines made up for the test, most of them deliberately malformed.
    texts = ["s,1,2.0,extra", "s,1", "s,x,2.0", "s, 1,2.0", "s,+5,2.5e1\r", "s,1,NaN", "s,1,-Infinity",
             "s,1,", "s,1,2,", ",,", None, "s,99999999999999999999,1", "s,1,0x10", "s,1,1d", "s,1, 7 \t",
             " s ,-3,.5", "s,1,-", "s,1,1e400"]
    got = parse_rows(spark, texts)
    valid = {i for i, r in got.items() if r.error is None}
    assert valid == {0, 4, 5, 6, 8, 14, 15, 17}
    assert (got[0].sensor_id, got[0].ts, got[0].temp) == ("s", 1, 2.0)
    assert (got[4].ts, got[4].temp) == (5, 25.0)
    assert math.isnan(got[5].temp) and got[6].temp == -math.inf
    assert got[15].sensor_id == " s " and got[15].ts == -3 and got[15].temp == 0.5
    assert got[17].temp == math.inf
    assert got[10].error == "null value" and got[1].error == "fewer than three fields"


def test_integer_parse(spark):
    # Integer lines made up for the test, several deliberately malformed.
    texts = ["1", "-2", "+3", "x", " 5", "5.0", "2147483648", "", "-2147483648", "007", "-0",
             "١٢", "1e3", "0x10", "+-1", "2 3"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, value string")
    got = {r.i: r.number for r in parse_integers(df).collect()}
    assert {i for i, n in got.items() if n is not None} == {0, 1, 2, 8, 9, 10, 11}
    assert [got[i] for i in (0, 1, 2, 8, 9, 10, 11)] == [1, -2, 3, -2147483648, 7, 0, 12]


def test_strict_mode_names_first_bad_line(spark):
    df = spark.createDataFrame([(1, 2, "5"), (1, 1, "x"), (0, 9, "y")], "conn_id long, line_no long, value string")
    parsed = parse_integers(df)
    with pytest.raises(BadRecordError, match="line_no=9"):
        require_valid(parsed, ["conn_id", "line_no"], "value")


def test_split_words_follows_java_split(spark):
    lines = ["a  b ", " a", "", "   ", "hello world", "x y\tz\r"]
    df = spark.createDataFrame([(l,) for l in lines], "v string")
    got = [r.w for r in df.select(split_words(F.col("v")).alias("w")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["hello", "world"], ["x y\tz\r"]]


def test_java_double_text_and_record_text(spark):
    vals = [31.8, 19.0, -3.25, float("nan"), float("inf"), 1.0e7, 0.001, 1.0e-4, -0.0, 123456.789]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r.s for r in df.select(java_double_text(F.col("x")).alias("s")).collect()]
    assert got == ["31.8", "19.0", "-3.25", "NaN", "Infinity", "1.0E7", "0.001", "1.0E-4", "-0.0", "123456.789"]
    one = spark.createDataFrame([("sensor_1", 1547718199, 31.8)], "sensor_id string, ts long, temp double")
    text = one.select(reading_text(F.col("sensor_id"), F.col("ts"), F.col("temp"))).first()[0]
    assert text == "SensorReading{sensorId='sensor_1', timestamp=1547718199, temp=31.8}"


def test_utf8_decode_replaces_ill_formed_bytes(spark):
    # Byte strings made up for the test, with broken UTF-8 sequences.
    vals = [b"ok", b"a\xffb", b"\xe4\xb8", None, "é".encode()]
    df = spark.createDataFrame([(v,) for v in vals], "b binary")
    got = [r.t for r in df.select(utf8_text(F.col("b")).alias("t")).collect()]
    assert got == [v.decode("utf-8", "replace") if v is not None else None for v in vals]


def test_an_encoded_surrogate_is_one_replacement(spark):
    values = [b"a\xed\xa0\x80b", b"\xed\xa0\x80\xed\xb0\x80", b"\xff\xfe", b"\xed\x9f\xbf", "é".encode() + b"\xed\xbf", b"ok", None]
    got = spark.createDataFrame([(v,) for v in values], "b binary").select(utf8_text(F.col("b"))).collect()
    assert [r[0] for r in got[:4]] == ["a�b", "��", "��", "퟿"] and got[5][0] == "ok" and got[6][0] is None


def test_filters_on_a_reading_do_not_repeat_its_parse(spark):
    lines = spark.createDataFrame([(1, "a,1,2.5"), (1, "a,1,2.5"), (2, "b,2,NaN"), (3, "c,x,1")], "i int, v string").distinct()
    finite = with_reading(lines, "v").where("error is null and not isnan(temp) and abs(temp) < 1e9")
    filters = [x for x in finite._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in x]
    assert filters and not any("RLIKE" in x for x in filters)
    assert [r.i for r in finite.collect()] == [1]
