"""Card-transaction jobs: ingest, quarantine, enrichment and reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle.operators import avro_ingest, json_ingest
from riffle.operators.cardholders import cardholder_rejects as cardholder_reject_rows
from riffle.operators.enrich import inner_enrich, lookup_enrich
from riffle.operators.transactions import TRANSACTION_COLUMNS, judge_transactions
from riffle.operators.transactions import transaction_rejects as transaction_reject_rows
from riffle.operators.windows import exact_total
from riffle.plans import inputs as I
from riffle.sources.topic import value_text

ENVELOPE = ["topic", "partition", "offset", "value"]


# ---- ingest and quarantine -------------------------------------------------

def ingest_transactions_csv(spark: SparkSession, base: str) -> DataFrame:
    """Typed transactions from the comma-separated topic, one row per valid record."""
    return I.transactions(spark, base)


def transaction_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Invalid comma-separated records with the first rule each breaks."""
    return transaction_reject_rows(I.records(spark, base, I.CSV_FEED, ENVELOPE))


def ingest_transactions_labeled(spark: SparkSession, base: str) -> DataFrame:
    """Labeled transactions: the eight fields plus the integer fraud flag."""
    return I.labeled_transactions(spark, base)


def topic_record_values(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct topic record's payload as text, with its position and arrival time."""
    recs = I.records(spark, base, I.CSV_FEED, ["topic", "partition", "offset", "timestamp", "value"])
    return recs.select("topic", "partition", "offset", "timestamp", value_text().alias("value_text"))


def json_camel_to_columns(spark: SparkSession, base: str) -> DataFrame:
    recs = I.records(spark, base, I.JSON_FEED, ENVELOPE).where(F.col("topic") == json_ingest.CAMEL_TOPIC)
    return json_ingest.json_to_columns(recs, json_ingest.CAMEL_FIELDS)


def json_snake_to_columns(spark: SparkSession, base: str) -> DataFrame:
    recs = I.records(spark, base, I.JSON_FEED, ENVELOPE).where(F.col("topic") == json_ingest.SNAKE_TOPIC)
    return json_ingest.json_to_columns(recs, json_ingest.SNAKE_FIELDS)


def normalize_json_transactions(spark: SparkSession, base: str) -> DataFrame:
    return json_ingest.normalize_json_transactions(I.records(spark, base, I.JSON_FEED, ENVELOPE))


def ingest_json_inferred(spark: SparkSession, base: str) -> DataFrame:
    """JSON payloads read with a schema inferred from the data; records that are
    not one JSON object keep their position with null columns."""
    return json_ingest.read_json_inferred(I.records(spark, base, I.JSON_FEED, ENVELOPE))


def ingest_transactions_avro(spark: SparkSession, base: str) -> DataFrame:
    return avro_ingest.ingest_avro_transactions(I.records(spark, base, I.AVRO_FEED, ENVELOPE),
                                                I.registry(spark, base))


def ingest_transactions_avro_reader_schema(spark: SparkSession, base: str) -> DataFrame:
    reg = I.registry(spark, base)
    return avro_ingest.ingest_avro_with_reader_schema(
        I.records(spark, base, I.AVRO_FEED, ENVELOPE), reg, avro_ingest.latest_reader_schema(reg))


def unified_transactions(spark: SparkSession, base: str) -> DataFrame:
    """All four feeds as one canonical transaction table, tagged by topic."""
    csv = I.transactions(spark, base)
    labeled = I.labeled_transactions(spark, base).select(*TRANSACTION_COLUMNS)
    js = json_ingest.normalize_json_transactions(I.records(spark, base, I.JSON_FEED, ENVELOPE))
    av = ingest_transactions_avro(spark, base).select(*TRANSACTION_COLUMNS)
    return csv.unionByName(labeled).unionByName(js).unionByName(av)


def json_transaction_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Invalid JSON records of both layouts with the first rule each breaks."""
    return json_ingest.json_transaction_rejects(I.records(spark, base, I.JSON_FEED, ENVELOPE))


def avro_transaction_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Avro records with a bad frame, unknown schema id, undecodable payload or bad time."""
    return avro_ingest.avro_rejects(I.records(spark, base, I.AVRO_FEED, ENVELOPE), I.registry(spark, base))


def labeled_transaction_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Invalid labeled records, including a missing or non-integer fraud flag."""
    return transaction_reject_rows(I.records(spark, base, I.LABELED_FEED, ENVELOPE), labeled=True)


def ingest_cardholders(spark: SparkSession, base: str) -> DataFrame:
    return I.cardholders(spark, base)


def cardholder_rejects(spark: SparkSession, base: str) -> DataFrame:
    return cardholder_reject_rows(I.cardholder_lines(spark, base))


def cardholders_inferred(spark: SparkSession, base: str) -> DataFrame:
    return I.cardholders_standard(spark, base)


def cardholder_latest(spark: SparkSession, base: str) -> DataFrame:
    return I.current_cardholders(spark, base)


# ---- enrichment ------------------------------------------------------------

LOOKUP_CUSTOMER = ["first", "last", "gender", "job", "city"]


def enrich_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Inner join of transactions with every valid customer line of the card."""
    txn = I.transactions(spark, base)
    cust = I.cardholders(spark, base)
    return inner_enrich(txn, cust, [
        "topic", "partition", "offset", "file_name", "line_no", "cc_num", "trans_time", "category",
        "merchant", "amt", "first", "last", "gender", "city", "state", "job"])


def enrich_json_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Snake-case JSON transactions, as text, joined with the standard-read
    customer table where the card texts are equal."""
    recs = I.records(spark, base, I.JSON_FEED, ENVELOPE).where(F.col("topic") == json_ingest.SNAKE_TOPIC)
    txn = json_ingest.json_to_columns(recs, json_ingest.SNAKE_FIELDS)
    cust = I.cardholders_standard(spark, base)
    cust_cols = ["first", "last", "gender", "street", "city", "state", "zip", "lat", "long", "job", "dob"]
    c = cust.select("file_name", "line_no", F.col("cc_num").cast("string").alias("_ck"), *cust_cols)
    joined = txn.join(c, txn["cc_num"] == c["_ck"], "inner")
    return joined.select("partition", "offset", "file_name", "line_no", "cc_num", "trans_num",
                         "trans_time", "category", "merchant", "amt", "merch_lat", "merch_long", *cust_cols)


def enrich_broadcast_lookup(spark: SparkSession, base: str, on_miss: str = "null") -> DataFrame:
    """Each transaction with its card's current customer; null columns on a miss."""
    return lookup_enrich(
        I.transactions(spark, base), I.current_cardholders(spark, base),
        ["topic", "partition", "offset", "cc_num", "trans_id", "trans_time", "amt", "merchant", "category"],
        LOOKUP_CUSTOMER, on_miss=on_miss)


def enrich_labeled_transactions(spark: SparkSession, base: str, on_miss: str = "null") -> DataFrame:
    return lookup_enrich(
        I.labeled_transactions(spark, base), I.current_cardholders(spark, base),
        ["topic", "partition", "offset", "cc_num", "trans_id", "trans_time", "amt", "merchant",
         "category", "fraud"],
        LOOKUP_CUSTOMER, on_miss=on_miss)


def enrich_inferred_json(spark: SparkSession, base: str) -> DataFrame:
    """Typed snake-case JSON transactions inner-joined with every customer line."""
    recs = I.records(spark, base, I.JSON_FEED, ENVELOPE).where(F.col("topic") == json_ingest.SNAKE_TOPIC)
    txn = json_ingest.normalize_json_transactions(recs)
    return inner_enrich(txn, I.cardholders(spark, base), [
        "partition", "offset", "file_name", "line_no", "cc_num", "trans_id", "trans_time", "amt",
        "merchant", "category", *LOOKUP_CUSTOMER])


def unmatched_cards(spark: SparkSession, base: str) -> DataFrame:
    """Cards with valid transactions but no valid customer line.

    Transactions are first reduced to one row per card, so the anti-join only
    moves one row per card however hot a card is."""
    per_card = I.transactions(spark, base).groupBy("cc_num").agg(
        F.count(F.lit(1)).alias("txn_count"), exact_total(F.col("amt")).alias("total_amt"))
    known = I.cardholders(spark, base).select("cc_num").distinct()
    return per_card.join(known, "cc_num", "left_anti")


def spend_by_state_category(spark: SparkSession, base: str) -> DataFrame:
    """Spend per customer state and transaction category (null state: no customer)."""
    enriched = lookup_enrich(I.transactions(spark, base), I.current_cardholders(spark, base),
                             ["cc_num", "category", "amt"], ["state"])
    return enriched.groupBy("state", "category").agg(
        F.count(F.lit(1)).alias("txn_count"), F.countDistinct("cc_num").alias("card_count"),
        exact_total(F.col("amt")).alias("total_amt"))


# ---- record-level reports --------------------------------------------------

def dedupe_transaction_records(spark: SparkSession, base: str) -> DataFrame:
    """Producer retries collapsed: identical parsed transactions become one row at
    the earliest position (envelope time, then partition, then offset)."""
    txn = I.transactions(spark, base, keep=["timestamp"])
    fields = ["cc_num", "trans_id", "trans_time", "category", "merchant", "amt", "merch_lat", "merch_long"]
    grouped = txn.groupBy(*fields).agg(
        F.min_by(F.struct("topic", "partition", "offset"),
                 F.struct("timestamp", "partition", "offset")).alias("_first"),
        F.count(F.lit(1)).alias("copies"))
    return grouped.select("_first.topic", "_first.partition", "_first.offset", *fields, "copies")


def transaction_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Card-and-time keys sent more than once with differing content."""
    txn = I.transactions(spark, base)
    content = F.struct("trans_id", "category", "merchant", "amt", "merch_lat", "merch_long")
    grouped = txn.groupBy("cc_num", "trans_time").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct(content).alias("versions"),
        F.min("amt").alias("min_amt"), F.max("amt").alias("max_amt"))
    return grouped.where(F.col("versions") > 1)


def late_transactions(spark: SparkSession, base: str, min_delay_seconds: int = 600) -> DataFrame:
    """Valid transactions that reached the topic more than ten minutes after their time."""
    txn = I.transactions(spark, base, keep=["timestamp"])
    return (txn.select("topic", "partition", "offset", "cc_num", "trans_time",
                       F.col("timestamp").alias("arrived"),
                       I.late_seconds("timestamp", "trans_time").alias("delay_seconds"))
            .where(F.col("delay_seconds") > F.lit(float(min_delay_seconds))))


def card_hourly_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per card and hour of transaction time: count, exact total, largest amount
    and distinct merchants, as velocity features."""
    txn = I.transactions(spark, base)
    hour = F.timestamp_micros(F.floor(F.unix_micros("trans_time") / F.lit(3_600_000_000))
                              * F.lit(3_600_000_000))
    return txn.groupBy("cc_num", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("txn_count"), exact_total(F.col("amt")).alias("total_amt"),
        F.max("amt").alias("max_amt"), F.countDistinct("merchant").alias("merchants"))


def feed_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Ingest health per topic across the comma-separated, labeled, JSON and Avro
    feeds. Each feed is read once and its records are judged while parsing, so only
    flags are shuffled to remove copies."""
    envelope = ["timestamp", "key"]
    feeds = [judge_transactions(I.raw_feed(spark, base, I.CSV_FEED)),
             judge_transactions(I.raw_feed(spark, base, I.LABELED_FEED), labeled=True),
             json_ingest.judge_json(I.raw_feed(spark, base, I.JSON_FEED), envelope),
             avro_ingest.judge_avro(I.raw_feed(spark, base, I.AVRO_FEED), I.registry(spark, base), envelope)]
    late = F.unix_micros("timestamp") - F.unix_micros("trans_time") > 600 * 1_000_000
    valid = F.col("reason").isNull()
    flagged = [feed.select("topic", "partition", "offset", F.col("key").isNull().alias("null_key"), valid.alias("valid"),
                           (valid & late).alias("late")) for feed in feeds]
    records = reduce(DataFrame.union, flagged).groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("stored"), *[F.bool_or(c).alias(c) for c in ("null_key", "valid", "late")])
    return records.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.col("stored") - 1).alias("archive_copies"),
        F.count_if("valid").alias("valid"), F.count_if(~F.col("valid")).alias("invalid"),
        F.count_if("late").alias("late"), F.count_if("null_key").alias("null_keys"))
