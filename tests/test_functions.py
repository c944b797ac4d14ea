"""Scalar expressions on odd inputs: NULL parts, one-word names, bad clock times."""

import datetime

from pyspark.sql import functions as F

from paddock.functions.scalar import (
    cast_to_schema, fn_case_when, fn_concat, fn_date_format, fn_position_score, fn_split_index, fn_to_timestamp,
    fn_upper,
)


def test_concat_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("a", "b"), ("a", None)], "x STRING, y STRING")
    assert [r[0] for r in df.select(fn_concat("x", F.lit("-"), "y")).collect()] == ["a-b", None]


def test_split_index_of_one_two_and_three_word_names(spark):
    # Made-up names of one, two and three words.
    df = spark.createDataFrame([("Solo",), ("Ana Lima",), ("Jo Van Berg",), (None,)], "name STRING")
    got = [tuple(r) for r in df.select(fn_split_index("name", " ", 0), fn_split_index("name", " ", 1)).collect()]
    assert got == [("Solo", None), ("Ana", "Lima"), ("Jo", "Van"), (None, None)]


def test_upper_follows_unicode_rules(spark):
    df = spark.createDataFrame([("élodie straße",)], "s STRING")
    assert df.select(fn_upper("s")).first()[0] == "ÉLODIE STRASSE"


def test_race_timestamp_parses_valid_clocks_only(spark):
    rows = [(datetime.date(2019, 3, 1), "14:10:00"), (datetime.date(2019, 3, 1), "25:61:00"),
            (datetime.date(2019, 3, 1), "\\N"), (datetime.date(2019, 3, 1), "TBC"), (None, "10:00:00")]
    df = spark.createDataFrame(rows, "d DATE, t STRING")
    got = [r[0] for r in df.select(fn_to_timestamp("d", "t").alias("ts")).collect()]
    assert got[0] == datetime.datetime(2019, 3, 1, 14, 10) and got[1:] == [None, None, None, None]


def test_date_format_and_case_when(spark):
    df = spark.createDataFrame([(datetime.date(1990, 1, 5), 1), (None, 2)], "dob DATE, position INT")
    out = df.select(fn_date_format("dob"), fn_case_when(F.col("position") == 1, F.lit("win"))).collect()
    assert [tuple(r) for r in out] == [("05-01-1990", "win"), (None, None)]


def test_position_score_and_cast_to_schema(spark):
    df = spark.createDataFrame([(1, 12.5), (10, 1.0), (None, 0.0)], "position INT, points FLOAT")
    scored = df.select(fn_position_score("position").alias("calculated_points"), "points")
    cast = cast_to_schema(scored, "calculated_points INT, points INT")
    assert [tuple(r) for r in cast.collect()] == [(10, 12), (1, 1), (None, 0)]
