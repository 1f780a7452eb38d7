"""Named order-payment and reconciliation queries over a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import payments as P
from eventlens.operators import sequences as S
from eventlens.session import use_utc
from eventlens.sources import tables
from eventlens.session import default_output_dir
from eventlens.sources.sinks import route


def _orders(spark, data_dir):
    use_utc(spark)
    return tables.order_events(spark, data_dir)


def _sides(spark, data_dir):
    use_utc(spark)
    return P.pays_of(tables.order_events(spark, data_dir)), P.receipt_rows(tables.receipts(spark, data_dir))


def order_payment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final payment status per order from its first create and first pay (15 minute timeout)."""
    return P.payment_status(_orders(spark, data_dir), "15 minutes")


def order_deadline_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict per created order at its 15 minute deadline."""
    return P.deadline_check(_orders(spark, data_dir), "15 minutes")


def order_pay_within_timeout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each creation paired with the order's next payment if within 15 minutes, else timed out."""
    pairs = S.followed_by(_orders(spark, data_dir), "order_id", "create", "pay", "15 minutes")
    return pairs.select(
        "order_id", F.col("first_time").alias("create_time"), F.col("second_time").alias("pay_time"),
        F.when(F.col("matched"), "matched").otherwise("timeout").alias("status"))


def order_status_routed(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Final statuses written to one output per status, computed once; returns their union."""
    status = P.payment_status(_orders(spark, data_dir), "15 minutes")
    out = output_dir or default_output_dir(spark, "order_status_routed", data_dir)
    return route(spark, status, "status", os.path.join(out, "status"))


def pay_receipt_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pay and receipt with equal tx_id within 5 s either side."""
    pays, recs = _sides(spark, data_dir)
    return P.interval_join(pays, recs, "-5 seconds", "5 seconds")


def pay_receipt_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched pairs and both kinds of leftovers within 5 s, in one labelled result."""
    pays, recs = _sides(spark, data_dir)
    return P.reconcile(pays, recs, "5 seconds")


def unmatched_pays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pays with no receipt of equal tx_id within 5 s."""
    pays, recs = _sides(spark, data_dir)
    return P.unmatched_pays(pays, recs, "5 seconds")


def unmatched_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts with no pay of equal tx_id within 5 s."""
    pays, recs = _sides(spark, data_dir)
    return P.unmatched_receipts(pays, recs, "5 seconds")


def reconcile_repeated_tx(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-to-one reconciliation with one waiting row per side, for repeated tx ids."""
    pays, recs = _sides(spark, data_dir)
    return P.reconcile_one_slot(pays, recs, "5 seconds")


def order_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final status per order with receipt confirmation of its first pay."""
    use_utc(spark)
    return P.settlement(tables.order_events(spark, data_dir), tables.receipts(spark, data_dir))


def daily_payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per UTC day by final status and receipt confirmation."""
    return P.daily_summary(order_settlement(spark, data_dir))
