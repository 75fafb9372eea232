"""Edge cases of the text and JSON record rules, with the values they must give."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from riffle.functions.parse import exact_decimal, int32
from riffle.functions.text import space_tokens, split_fields
from riffle.operators.cardholders import parse_cardholders
from riffle.operators.windows import exact_total
from riffle.plans import fraud


def _values(spark, texts, expr):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in rows.orderBy("i").select(expr).collect()]


def test_only_spaces_end_tokens(spark):
    got = _values(spark, ["a b \r", "a b  ", " a", "", "  "], space_tokens(F.col("t")))
    assert got == [["a", "b", "\r"], ["a", "b"], ["", "a"], [""], []]


def test_line_breaks_are_part_of_fields(spark):
    assert _values(spark, ["a,b,,", "a,,\n"], split_fields(F.col("t"), ",")) == [["a", "b"], ["a", "", "\n"]]
    assert _values(spark, ["1", "1\n", "-2"], int32(F.col("t"))) == [1, None, -2]
    assert _values(spark, ["1.5", "1.5\n"], exact_decimal(F.col("t"))) == [1.5, None]


def test_only_one_carriage_return_is_dropped(spark):
    # Made-up customers; the last line ends in two carriage returns.
    line = "4000,Ann,Lee,F,1 Road,Town,NY,10001,40.5,-74.25,clerk,1980-02-03T00:00:00.000+05:30"
    rows = [("f", 1, line), ("f", 2, line + "\r"), ("f", 3, line + "\r\r")]
    got = parse_cardholders(spark.createDataFrame(rows, "file_name string, line_no int, line string"))
    assert sorted(r["line_no"] for r in got.collect()) == [1, 2]


def test_too_large_amounts_give_no_total(spark):
    rows = spark.createDataFrame([("a", 1e17), ("a", 1.0), ("b", 0.125), ("b", 2.0)], "k string, amt double")
    got = {r.k: r.total for r in rows.groupBy("k").agg(exact_total(F.col("amt")).alias("total")).collect()}
    assert got == {"a": None, "b": Decimal("2.13")}


def test_fraud_scores_rank_the_held_out_day(spark, sf_small):
    report = fraud.fraud_model_auc(spark, sf_small).first()
    assert report["frauds"] > 0 and report["auc"] >= 0.8
