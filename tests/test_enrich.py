"""Enrichment joins: misses and repeated customers."""

from __future__ import annotations

import pytest

from riffle.operators.cardholders import latest_cardholders
from riffle.operators.enrich import inner_enrich, lookup_enrich


@pytest.fixture()
def sides(spark):
    txn = spark.createDataFrame([(1, "A"), (2, "B"), (3, "Z"), (4, "A ")], "offset long, cc_num string")
    cust = spark.createDataFrame(
        [("f", 1, "A", "Ann"), ("f", 2, "B", "Bob-old"), ("f", 3, "B", "Bob-new")],
        "file_name string, line_no int, cc_num string, first string")
    return txn, cust


def test_inner_join_drops_misses_and_multiplies_repeats(sides):
    txn, cust = sides
    got = sorted((r.offset, r.first) for r in inner_enrich(txn, cust, ["offset", "cc_num", "first"]).collect())
    assert got == [(1, "Ann"), (2, "Bob-new"), (2, "Bob-old")]


def test_lookup_takes_current_customer_and_nulls_misses(sides):
    txn, cust = sides
    current = latest_cardholders(cust)
    got = sorted((r.offset, r.first) for r in lookup_enrich(txn, current, ["offset", "cc_num"], ["first"]).collect())
    assert got == [(1, "Ann"), (2, "Bob-new"), (3, None), (4, None)]


def test_strict_lookup_names_the_unknown_card(sides):
    txn, cust = sides
    with pytest.raises(Exception, match="unknown card: Z|unknown card: A "):
        lookup_enrich(txn, latest_cardholders(cust), ["offset", "cc_num"], ["first"], on_miss="fail").collect()
    known = txn.where("cc_num IN ('A', 'B')")
    assert lookup_enrich(known, latest_cardholders(cust), ["offset", "cc_num"], ["first"],
                         on_miss="fail").count() == 2
