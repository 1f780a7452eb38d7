"""Order payment outcomes and payment-to-receipt reconciliation.

Statuses are aggregates per order (first create, first pay), so they run as
partial hash aggregations that stay correct and balanced under hot keys.
Pays and receipts are matched by an equi-join on the transaction id plus a
time bucket: a receipt lies in one bucket of width ``upper - lower`` and a pay
is copied into the one or two buckets its tolerance range touches, so each
qualifying pair meets exactly once and a hot transaction id is spread over
its time buckets. The exact range test runs after the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.columns import utc_day
from eventlens.operators.sessions import with_run
from eventlens.operators.windows import duration_ms

RECONCILE_COLUMNS = ["tx_id", "status", "order_id", "pay_time", "pay_channel", "receipt_time"]


def _us(c):
    return F.unix_micros(F.col(c) if isinstance(c, str) else c)


def first_times(orders: DataFrame, create: str = "create", pay: str = "pay") -> DataFrame:
    """Per order: earliest create time ``c`` and earliest pay time ``p`` (either may be NULL)."""
    return orders.groupBy("order_id").agg(
        F.min(F.when(F.col("event_type") == create, F.col("ts"))).alias("create_time"),
        F.min(F.when(F.col("event_type") == pay, F.col("ts"))).alias("pay_time"),
    ).filter(F.col("create_time").isNotNull() | F.col("pay_time").isNotNull())


def status_of(create_time, pay_time, timeout_us: int):
    c, p = F.col(create_time), F.col(pay_time)
    return (F.when(c.isNotNull() & p.isNotNull() & (_us(p) < _us(c) + timeout_us), "paid")
            .when(c.isNotNull() & p.isNotNull(), "paid_late")
            .when(c.isNotNull(), "timeout")
            .otherwise("pay_without_create"))


def payment_status(orders: DataFrame, timeout="15 minutes") -> DataFrame:
    """One final status per order: paid, paid_late, timeout or pay_without_create.

    From the first create ``c`` and first pay ``p``: paid when ``p < c + timeout``
    (also when the pay came first), paid_late otherwise; timeout with no pay;
    pay_without_create with no create. Columns: order_id, status, create_time, pay_time.
    """
    t = duration_ms(timeout) * 1000
    return first_times(orders).select(
        "order_id", status_of("create_time", "pay_time", t).alias("status"), "create_time", "pay_time")


def deadline_check(orders: DataFrame, timeout="15 minutes") -> DataFrame:
    """Verdict per created order at ``first create + timeout``: paid (inclusive) or timeout.

    Orders without a create, or whose first pay precedes the first create, give
    no row. Columns: order_id, status, deadline.
    """
    return verdicts(first_times(orders), timeout).filter(F.col("status").isNotNull())


def verdicts(times: DataFrame, timeout="15 minutes") -> DataFrame:
    """``deadline_check`` from first times; the orders that it leaves out have no status."""
    t = duration_ms(timeout) * 1000
    created = F.col("create_time").isNotNull() & (F.col("pay_time").isNull() | (F.col("pay_time") >= F.col("create_time")))
    deadline = F.timestamp_micros(_us("create_time") + t)
    paid = F.col("pay_time").isNotNull() & (_us("pay_time") <= _us("create_time") + t)
    status = F.when(created & paid, "paid").when(created, "timeout")
    return times.select("order_id", status.alias("status"), deadline.alias("deadline"))


def with_transaction(orders: DataFrame) -> DataFrame:
    """Order rows that carry a transaction id (non-NULL, non-empty); the event type is not tested."""
    return orders.filter(F.col("tx_id").isNotNull() & (F.col("tx_id") != ""))


def pays_of(orders: DataFrame) -> DataFrame:
    """Pays for matching: rows with a transaction id, as (order_id, tx_id, pay_time)."""
    return with_transaction(orders).select("order_id", "tx_id", F.col("ts").alias("pay_time"))


def receipt_rows(receipts: DataFrame) -> DataFrame:
    return receipts.select("tx_id", "pay_channel", F.col("ts").alias("receipt_time"))


def interval_join(pays: DataFrame, receipts: DataFrame, lower="-5 seconds", upper="5 seconds") -> DataFrame:
    """Every (pay, receipt) with equal tx_id and receipt time in [pay + lower, pay + upper].

    Inputs: pays (order_id, tx_id, pay_time), receipts (tx_id, pay_channel,
    receipt_time), each possibly with more columns, which are carried along.
    Both bounds are inclusive; repeated rows multiply pairs. Columns: the pay
    columns, then the receipt columns other than tx_id.
    """
    lo, hi = duration_ms(lower) * 1000, duration_ms(upper) * 1000
    width = max(hi - lo, 1)
    p = pays.select("*", F.explode(F.sequence(
        F.floor((_us("pay_time") + lo) / width).cast("bigint"),
        F.floor((_us("pay_time") + hi) / width).cast("bigint"))).alias("_b"))
    r = receipts.select("*", F.floor(_us("receipt_time") / width).cast("bigint").alias("_b"))
    cond = ((p["tx_id"] == r["tx_id"]) & (p["_b"] == r["_b"])
            & (_us(r["receipt_time"]) >= _us(p["pay_time"]) + lo)
            & (_us(r["receipt_time"]) <= _us(p["pay_time"]) + hi))
    keep_p = [p[c] for c in pays.columns]
    keep_r = [r[c] for c in receipts.columns if c != "tx_id"]
    return p.join(r, cond, "inner").select(*keep_p, *keep_r)


SPANS_PER_BUCKET = 12


def _with_near(pays: DataFrame, receipts: DataFrame, tolerance, **values: Column) -> DataFrame:
    """Every pay and receipt once, with ``values`` taken over the rows of its tx_id at most ``tolerance`` away.

    Both sides are shuffled together, once, by tx_id and time bucket. Rows near
    a bucket's edge are also visitors in the bucket beside it, where they are
    seen but not returned. So a busy tx_id is spread over its buckets. ``known``
    marks rows with a tx_id and a time; others can't match anything.
    """
    tol_us = duration_ms(tolerance) * 1000
    width = max(SPANS_PER_BUCKET * tol_us, 1_000_000)
    sides = pays.select("tx_id", "order_id", "pay_time", F.lit(True).alias("is_pay"), _us("pay_time").alias("t")).unionByName(
        receipts.select("tx_id", "pay_channel", "receipt_time", F.lit(False).alias("is_pay"), _us("receipt_time").alias("t")), allowMissingColumns=True)
    reached = F.sequence(F.floor((F.col("t") - tol_us) / width), F.floor((F.col("t") + tol_us) / width))
    placed = sides.select("*", F.explode_outer(reached).alias("bucket"), (F.col("tx_id").isNotNull() & F.col("t").isNotNull()).alias("known"))
    near = Window.partitionBy("tx_id", "bucket").orderBy("t").rangeBetween(-tol_us, tol_us)
    found = placed.select("*", *[value.over(near).alias(name) for name, value in values.items()])
    return found.where(F.col("bucket").eqNullSafe(F.floor(F.col("t") / width)))


def _number_of(side: Column) -> Column:
    return F.count(F.when(F.col("known") & side, 1))


def reconcile(pays: DataFrame, receipts: DataFrame, tolerance="5 seconds") -> DataFrame:
    """Matched pairs and leftovers of both sides, labelled by status.

    'matched' per pay and receipt with equal tx_id at most ``tolerance`` apart;
    'unmatched_pay' per pay row with no match; 'unmatched_receipt' per receipt
    row with no match. Repeated rows count each time.
    """
    is_pay = F.col("is_pay")
    receipt = F.when(F.col("known") & ~is_pay, F.struct("pay_channel", "receipt_time"))
    rows = _with_near(pays, receipts, tolerance, near_receipts=F.collect_list(receipt), near_pays=_number_of(is_pay))
    met = rows.where(is_pay | (F.col("near_pays") == 0)).select("*", F.explode_outer(F.when(is_pay, F.col("near_receipts"))).alias("met"))
    status = F.when(~is_pay, "unmatched_receipt").when(F.col("met").isNull(), "unmatched_pay").otherwise("matched")
    return met.select(
        "tx_id", status.alias("status"), "order_id", "pay_time", F.coalesce("met.pay_channel", "pay_channel").alias("pay_channel"),
        F.coalesce("met.receipt_time", "receipt_time").alias("receipt_time"))


def unmatched_pays(pays: DataFrame, receipts: DataFrame, tolerance="5 seconds") -> DataFrame:
    """Pay rows with no receipt of equal tx_id within ``tolerance``: order_id, tx_id, pay_time."""
    rows = _with_near(pays, receipts, tolerance, near_receipts=_number_of(~F.col("is_pay")))
    return rows.where(F.col("is_pay") & (F.col("near_receipts") == 0)).select("order_id", "tx_id", "pay_time")


def unmatched_receipts(pays: DataFrame, receipts: DataFrame, tolerance="5 seconds") -> DataFrame:
    """Receipt rows with no pay of equal tx_id within ``tolerance``: tx_id, pay_channel, receipt_time."""
    rows = _with_near(pays, receipts, tolerance, near_pays=_number_of(F.col("is_pay")))
    return rows.where(~F.col("is_pay") & (F.col("near_pays") == 0)).select("tx_id", "pay_channel", "receipt_time")


def reconcile_one_slot(pays: DataFrame, receipts: DataFrame, tolerance="5 seconds") -> DataFrame:
    """One-to-one reconciliation when transaction ids repeat, one waiting row per side.

    Per tx_id, rows are read in time order (pays before receipts at equal
    times, then order_id or pay_channel). For each row: waiting rows more than
    ``tolerance`` older are emitted unmatched; then the row matches the other
    side's waiting row, or displaces its own side's waiting row (emitted
    unmatched), or waits. Leftovers at the end are emitted unmatched. Every
    input row appears in exactly one output row.

    Only the row just before can ever be waiting. So a row can match that one
    alone, if it is of the other side and in time, and in a chain of rows that
    could each match the one before, the first two match, then the next two, and
    so on. Nothing waits over a pause longer than ``tolerance``, so a busy
    tx_id is cut there and spread over tasks.
    """
    tol_us = duration_ms(tolerance) * 1000
    no_text, no_number = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    tagged = pays.select("tx_id", _us("pay_time").alias("t"), F.lit(0).alias("side"), "order_id", no_text.alias("pay_channel")).unionByName(
        receipts.select("tx_id", _us("receipt_time").alias("t"), F.lit(1).alias("side"), no_number.alias("order_id"), "pay_channel"))
    inside = Window.partitionBy("tx_id", "run").orderBy("t", "side", F.asc_nulls_first("order_id"), F.asc_nulls_first("pay_channel"))
    could_match = (F.col("side") != F.lag("side").over(inside)) & (F.col("t") - F.lag("t").over(inside) <= tol_us)
    rows = with_run(tagged, "tx_id", tol_us).select(
        "*", F.coalesce(could_match, F.lit(False)).alias("follows"), F.row_number().over(inside).alias("n"),
        F.lag(F.struct("t", "order_id", "pay_channel")).over(inside).alias("before"))
    numbered = Window.partitionBy("tx_id", "run").orderBy("n")
    chain_start = F.max(F.when(~F.col("follows"), F.col("n"))).over(numbered)
    placed = rows.withColumn("second", (F.col("n") - chain_start) % 2 == 1).withColumn("met", F.lead("follows", 1, False).over(numbered))
    is_pay, matched = F.col("side") == 0, F.col("second")

    def value(name: str, pays_side: bool) -> Column:
        """A column of the row's pay or receipt: its own, or that of the row that it matches."""
        return F.when(is_pay if pays_side else ~is_pay, F.col(name)).when(matched, F.col("before")[name])

    status = F.when(matched, "matched").when(is_pay, "unmatched_pay").otherwise("unmatched_receipt")
    return placed.where(matched | ~F.col("met")).select(
        "tx_id", status.alias("status"), value("order_id", True).alias("order_id"), F.timestamp_micros(value("t", True)).alias("pay_time"),
        value("pay_channel", False).alias("pay_channel"), F.timestamp_micros(value("t", False)).alias("receipt_time"))


def settlement(orders: DataFrame, receipts: DataFrame, timeout="15 minutes", tolerance="5 seconds") -> DataFrame:
    """Final status per order plus whether its first pay was confirmed by a receipt.

    The first pay is the earliest 'pay' row, ties by the smaller tx_id (NULL
    last). receipt_time is the earliest receipt with that tx_id within
    ``tolerance`` of the pay. Columns: order_id, status, create_time, pay_time,
    tx_id, receipt_time, reconciled.
    """
    t = duration_ms(timeout) * 1000
    agg = orders.groupBy("order_id").agg(
        F.min(F.when(F.col("event_type") == "create", F.col("ts"))).alias("create_time"),
        F.min(F.when(F.col("event_type") == "pay",
                     F.struct(F.col("ts"), F.col("tx_id").isNull().alias("_null"), F.col("tx_id")))).alias("_first"),
    ).filter(F.col("create_time").isNotNull() | F.col("_first").isNotNull())
    base = agg.select(
        "order_id", "create_time", F.col("_first.ts").alias("pay_time"),
        F.when(F.col("_first.tx_id") != "", F.col("_first.tx_id")).alias("tx_id"),
    ).withColumn("status", status_of("create_time", "pay_time", t))
    first_pays = base.filter(F.col("tx_id").isNotNull()).select("order_id", "tx_id", "pay_time")
    tol = duration_ms(tolerance)
    confirmed = interval_join(first_pays, receipt_rows(receipts), f"-{tol} ms", f"{tol} ms").groupBy(
        "order_id").agg(F.min("receipt_time").alias("receipt_time"))
    return base.join(confirmed, "order_id", "left").select(
        "order_id", "status", "create_time", "pay_time", "tx_id", "receipt_time",
        F.col("receipt_time").isNotNull().alias("reconciled"))


def daily_summary(settled: DataFrame) -> DataFrame:
    """Orders per UTC day of their earlier of create and pay time, by status and confirmation."""
    day = utc_day(F.unix_seconds(F.least("create_time", "pay_time")))
    return settled.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("orders"),
        *[F.count(F.when(F.col("status") == s, 1)).alias(s)
          for s in ("paid", "paid_late", "timeout", "pay_without_create")],
        F.count(F.when(F.col("reconciled"), 1)).alias("reconciled"),
    )
