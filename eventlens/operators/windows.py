"""Time windows, counts and rankings.

Sliding windows are the expensive part of every job here: a 1 hour window
sliding by 5 s puts each event in 720 windows, so ``F.window`` would multiply
the input 720-fold before the shuffle. Instead the operators work on panes
(slide-wide buckets, as in "No Pane, No Gain", SIGMOD Record 2005):

1. Count per key and pane (partial aggregation, so hot keys collapse early).
2. Turn each pane count ``c`` at pane ``p`` into +c at window end ``p + 1``
   and -c at ``p + n + 1`` (``n = size / slide``). A running sum per key in
   window-end order gives *segments*: runs of window ends with one count.
   Each key holds at most two change points per pane of the time span, so
   even the hottest key's window stays small.
3. Expand segments to window ends only at the end (``sliding_counts``), or, for
   top-k, only those segments that can still reach the top k
   (``sliding_top_k``), after pruning with a per-block lower bound.

For top-k, most keys are left out before step 1 (``contenders``), so what is
sorted depends on how close the ranking is, not on the number of keys.

All window ends are aligned to the epoch, and windows are ``[start, end)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.columns import utc_day
from eventlens.session import saved

_UNITS = {"ms": 1, "millisecond": 1, "s": 1000, "second": 1000, "min": 60_000, "minute": 60_000,
          "h": 3_600_000, "hour": 3_600_000, "d": 86_400_000, "day": 86_400_000}


def duration_ms(value) -> int:
    """'1 hour', '5 seconds', '10 min' or a number of seconds, in milliseconds."""
    if isinstance(value, (int, float)):
        return int(value * 1000)
    amount, unit = str(value).strip().split()
    unit = unit.lower().rstrip("s") if unit.lower() not in ("ms", "s") else unit.lower()
    return int(float(amount) * _UNITS[unit])


def _keys(keys) -> list[str]:
    if keys is None:
        return []
    return [keys] if isinstance(keys, str) else list(keys)


def tumbling_counts(df: DataFrame, keys=None, size="1 hour", ts: str = "ts",
                    count_name: str = "count") -> DataFrame:
    """Rows per key and tumbling window: window_start, window_end, *keys, count."""
    size_ms = duration_ms(size)
    keys = _keys(keys)
    start = F.floor(F.unix_millis(F.col(ts)) / size_ms).cast("bigint") * size_ms
    out = df.filter(F.col(ts).isNotNull()).groupBy(start.alias("_start"), *keys).agg(
        F.count(F.lit(1)).alias(count_name))
    return out.select(
        F.timestamp_millis("_start").alias("window_start"),
        F.timestamp_millis(F.col("_start") + size_ms).alias("window_end"),
        *keys,
        count_name,
    )


def pane_counts(df: DataFrame, keys, slide, ts: str = "ts") -> DataFrame:
    """Rows per key and slide-wide pane ``p = floor(ts / slide)``: *keys, p, c."""
    return whole_panes(pane_rows(df, keys, slide, ts), keys)


def pane_rows(df: DataFrame, keys, slide, ts: str = "ts") -> DataFrame:
    """Each row as a count of one in its pane: *keys, p, c."""
    pane = F.floor(F.unix_millis(F.col(ts)) / duration_ms(slide)).cast("bigint")
    return df.filter(F.col(ts).isNotNull()).select(*_keys(keys), pane.alias("p"), F.lit(1).cast("bigint").alias("c"))


def whole_panes(parts: DataFrame, keys) -> DataFrame:
    """Pane counts that may come in several rows (*keys, p, c), added up."""
    return parts.groupBy(*_keys(keys), "p").agg(F.sum("c").alias("c"))


def segments_from_panes(panes: DataFrame, keys, n: int) -> DataFrame:
    """Constant-count runs of window ends per key, from pane counts.

    Returns ``*keys, e, e_next, cnt``: for every window end ``E = w * slide``
    with ``e <= w < e_next``, the key has ``cnt > 0`` rows in ``[E - size, E)``,
    where ``n = size / slide``.
    """
    keys = _keys(keys)
    deltas = panes.select(
        *keys,
        F.inline(F.array(
            F.struct((F.col("p") + 1).alias("e"), F.col("c").alias("d")),
            F.struct((F.col("p") + n + 1).alias("e"), (-F.col("c")).alias("d")),
        )),
    )
    return segments_from_deltas(deltas, keys) if keys else _blocked_segments(deltas, KEYLESS_BLOCK)


def segments_from_deltas(deltas: DataFrame, keys: list[str]) -> DataFrame:
    """Constant-count runs of window ends per key from count changes ``d`` at window ends ``e``: *keys, e, e_next, cnt."""
    w = Window.partitionBy(*keys).orderBy("e")
    running = deltas.select(
        *keys,
        "e",
        F.sum("d").over(w.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias("cnt"),
        F.lead("e").over(w).alias("e_next"),
    )
    # Peers at one window end share the running count; keep the last of them.
    return running.filter((F.col("cnt") > 0) & (F.col("e_next") > F.col("e")))


# Window ends per block when a running sum has no key to partition by.
KEYLESS_BLOCK = 4096


def _blocked_segments(deltas: DataFrame, block: int) -> DataFrame:
    """Runs of equal counts for keyless deltas (e, d), partitioned by blocks of ``block`` ends.

    Each block's running sum starts from a carry-in, the sum of all deltas of
    earlier blocks, computed on a table of one row per block. A zero delta at
    every block start makes each block's first run begin at the block, and
    runs are cut at block ends, so no task sorts more than one block.
    """
    deltas = deltas.withColumn("_b", F.floor(F.col("e") / block).cast("bigint"))
    wb = Window.orderBy("_b")
    sums = deltas.groupBy("_b").agg(F.sum("d").alias("_s")).select(
        "_b", "_s", (F.sum("_s").over(wb) - F.col("_s")).alias("_carry"), F.lead("_b").over(wb).alias("_b_next"))
    # Where nothing is carried over, the empty blocks up to the next event have no counts.
    gaps = sums.filter((F.col("_b_next") > F.col("_b") + 1) & (F.col("_carry") + F.col("_s") > 0)).select(
        F.explode(F.sequence(F.col("_b") + 1, F.col("_b_next") - 1)).alias("_b"),
        (F.col("_carry") + F.col("_s")).alias("_carry"))
    starts = sums.select("_b", "_carry").unionByName(gaps)
    zero = starts.select((F.col("_b") * block).alias("e"), F.lit(0).cast("bigint").alias("d"), "_b")
    w = Window.partitionBy("_b").orderBy("e")
    running = deltas.select("e", F.col("d").cast("bigint").alias("d"), "_b").unionByName(zero).select(
        "_b", "e",
        F.sum("d").over(w.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias("_local"),
        F.lead("e").over(w).alias("_next"))
    out = running.join(starts, "_b").select(
        "e", (F.col("_local") + F.col("_carry")).alias("cnt"),
        F.coalesce(F.col("_next"), (F.col("_b") + 1) * block).alias("e_next"))
    return out.filter((F.col("cnt") > 0) & (F.col("e_next") > F.col("e")))


def window_segments(df: DataFrame, keys, size, slide, ts: str = "ts") -> DataFrame:
    """``segments_from_panes`` over raw rows with an event-time column."""
    size_ms, slide_ms = duration_ms(size), duration_ms(slide)
    if size_ms % slide_ms:
        raise ValueError("slide must divide size")
    return segments_from_panes(pane_counts(df, keys, slide, ts), keys, size_ms // slide_ms)


def sliding_counts(df: DataFrame, keys=None, size="1 hour", slide="5 seconds", ts: str = "ts",
                   count_name: str = "count") -> DataFrame:
    """Rows per key and sliding window: window_start, window_end, *keys, count.

    Equivalent to ``groupBy(window(ts, size, slide), *keys).count()`` without
    expanding every input row into ``size / slide`` copies: the expansion happens
    once per (key, window) with a non-zero count, after the last shuffle.
    """
    keys = _keys(keys)
    size_ms, slide_ms = duration_ms(size), duration_ms(slide)
    if size_ms % slide_ms:
        return _sliding_counts_generic(df, keys, size, slide, ts, count_name)
    seg = window_segments(df, keys, size, slide, ts)
    ends = seg.select(*keys, "cnt", F.explode(F.sequence("e", F.col("e_next") - 1)).alias("w"))
    return ends.select(
        F.timestamp_millis(F.col("w") * slide_ms - size_ms).alias("window_start"),
        F.timestamp_millis(F.col("w") * slide_ms).alias("window_end"),
        *keys,
        F.col("cnt").alias(count_name),
    )


def _sliding_counts_generic(df, keys, size, slide, ts, count_name):
    w = F.window(ts, f"{duration_ms(size)} milliseconds", f"{duration_ms(slide)} milliseconds")
    return df.groupBy(w.alias("win"), *keys).agg(F.count(F.lit(1)).alias(count_name)).select(
        F.col("win.start").alias("window_start"), F.col("win.end").alias("window_end"), *keys, count_name
    )


def sliding_top_k(df: DataFrame, key: str, k: int, size="1 hour", slide="5 seconds", ts: str = "ts",
                  count_name: str = "count", blocks_per_window: int = 6) -> DataFrame:
    """Top ``k`` keys by row count in every sliding window: window_end, rank, key, count.

    Ranks run 1..k by count descending, ties broken by the smaller key; windows
    with fewer keys give fewer rows. Exact.

    Pruning: window ends are grouped into blocks of ``B`` consecutive ends. All
    windows ending in block ``b`` share a core range of panes, so a key's count
    in that core is a lower bound of its count in each of those windows, and the
    k-th largest core count ``LB(b)`` bounds the k-th largest window count from
    below. A segment piece whose count is below ``LB(b)`` can never rank, and is
    dropped before the expansion to window ends.
    """
    size_ms, slide_ms = duration_ms(size), duration_ms(slide)
    if size_ms % slide_ms:
        counts = _sliding_counts_generic(df, [key], size, slide, ts, count_name)
        return top_n_per_group(counts, ["window_end"], [F.desc(count_name), F.asc(key)], k).select(
            "window_end", "rank", key, count_name
        )
    n = size_ms // slide_ms
    ranked = top_k_from_panes(pane_rows(df, [key], slide, ts), key, k, n, blocks_per_window)
    return ranked.select(
        F.timestamp_millis(F.col("w") * slide_ms).alias("window_end"),
        "rank",
        key,
        F.col("cnt").alias(count_name),
    )


def top_k_from_panes(panes: DataFrame, key: str, k: int, n: int, blocks_per_window: int = 6) -> DataFrame:
    """Top ``k`` keys per window end from pane counts (key, p, c): w, rank, key, cnt.

    ``w`` is the window end in slide units and ``n = size / slide``. A pane's
    count may come in several rows. Windows whose panes are only partly present
    get partial counts; callers that pass a pane range keep only the window ends
    that range fully covers.
    """
    panes = whole_panes(contenders(panes, key, k, n) if n > 1 else panes, key)
    if n < 8 * blocks_per_window:
        # Short windows: ranking the runs costs less than computing the bounds.
        return top_k_from_segments(segments_from_panes(panes, [key], n), key, k, n)
    B = max(1, n // max(1, blocks_per_window))
    # Lower bound per block from the core panes every window of the block covers:
    # pane p lies in window end e iff e - n <= p <= e - 1, so block b's core is
    # [b*B + B - 1 - n, b*B - 1], and pane p is core for b in [ceil((p+1)/B), floor((p+n+1-B)/B)].
    core = panes.select(
        key, "c",
        F.explode(F.sequence(
            F.ceil((F.col("p") + 1) / B).cast("bigint"),
            F.floor((F.col("p") + n + 1 - B) / B).cast("bigint"),
        )).alias("b"),
    )
    core_counts = core.groupBy("b", key).agg(F.sum("c").alias("cc"))
    kth = top_n_per_group(core_counts, ["b"], [F.desc("cc")], k).filter(F.col("rank") == k)
    bound = kth.select("b", F.col("cc").alias("lb"))

    # Segments of constant count, cut into per-block pieces and pruned.
    seg = segments_from_panes(panes, [key], n)
    pieces = seg.select(
        key, "cnt", "e", "e_next",
        F.explode(F.sequence(F.floor(F.col("e") / B).cast("bigint"),
                             F.floor((F.col("e_next") - 1) / B).cast("bigint"))).alias("b"),
    )
    pieces = pieces.join(bound, "b", "left").filter(F.col("cnt") >= F.coalesce(F.col("lb"), F.lit(0)))
    lo = F.greatest(F.col("e"), F.col("b") * B)
    hi = F.least(F.col("e_next"), (F.col("b") + 1) * B) - 1
    ends = pieces.select(key, "cnt", F.explode(F.sequence(lo, hi)).alias("w"))
    return top_n_per_group(ends, ["w"], [F.desc("cnt"), F.asc(key)], k)


# Up to so many (key, block) pairs are sent to every task instead of shuffling all counts to them.
FEW_CONTENDERS = 500_000


def contenders(panes: DataFrame, key: str, k: int, n: int) -> DataFrame:
    """The pane counts (key, p, c) without those that can't matter for the top ``k`` of any window of ``n`` panes.

    Time is cut into blocks of half a window. A window that starts in block b
    contains block b + 1 and ends by block b + 2. So its k-th largest count is at
    least the k-th largest of block b + 1, and a key that reaches it has a third of
    that in one of the three blocks. Only such keys are kept, with all their counts
    two blocks around; the others stay below the first ``k`` everywhere.
    """
    placed = panes.select(key, "p", "c", F.floor(F.col("p") / (n // 2)).cast("bigint").alias("b"))
    held = placed.groupBy(key, "b").agg(F.sum("c").alias("held"))
    # The k-th largest from the number of keys for each count, so that no task sorts the keys.
    from_top = F.sum("keys").over(Window.partitionBy("b").orderBy(F.desc("held")))
    kth = held.groupBy("b", "held").agg(F.count("*").alias("keys")).withColumn("upto", from_top).where(
        F.col("upto") >= k).groupBy("b").agg(F.max("held").alias("kth"))
    least = kth.select(F.explode(F.sequence(F.col("b") - 1, F.col("b") + 1)).alias("near"), "kth").groupBy("near").agg(
        F.min("kth").alias("least"), F.count("*").alias("known")).where("known = 3")
    strong = held.join(F.broadcast(least), F.col("b") == F.col("near"), "left").where(F.col("held") * 3 >= F.coalesce("least", F.lit(0)))
    wanted = saved(strong.select(F.col(key).alias("of"), F.explode(F.sequence(F.col("b") - 2, F.col("b") + 2)).alias("at")).distinct())
    if wanted.count() <= FEW_CONTENDERS:
        wanted = F.broadcast(wanted)
    return placed.join(wanted, F.col(key).eqNullSafe(F.col("of")) & (F.col("b") == F.col("at")), "left_semi").drop("b")


def top_k_from_segments(seg: DataFrame, key: str, k: int, n: int) -> DataFrame:
    """Top ``k`` keys per window end from runs of equal counts (key, e, e_next, cnt): w, rank, key, cnt.

    Window ends are the leaves of a binary tree, and a run is the union of a few
    of its nodes, at most two per level below the top one. A run that is not among
    the first ``k`` of a node is not among the first ``k`` at any window end
    there, so only ``k`` runs per node are ever expanded to window ends. Exact,
    ties included.
    """
    top = max(0, (n - 1).bit_length())

    def node(when, level: int, index):
        return F.when(when, F.struct(F.lit(level).alias("level"), index.alias("node")))

    nodes = []
    for level in range(top):
        width = 1 << level
        low, high = F.shiftright(F.col("e") + (width - 1), level), F.shiftright("e_next", level)
        nodes += [node((low < high) & (low.bitwiseAND(1) == 1), level, low),
                  node((low < high) & (high.bitwiseAND(1) == 1), level, high - 1)]
    low, high = F.shiftright(F.col("e") + ((1 << top) - 1), top), F.shiftright("e_next", top)
    whole = F.when(low < high, F.transform(F.sequence(low, F.greatest(low, high - 1)), lambda i: F.struct(F.lit(top).alias("level"), i.alias("node"))))
    pieces = seg.select(key, "cnt", F.explode(F.concat(F.array(*nodes), F.coalesce(whole, F.array()))).alias("at") if nodes
                        else F.explode(whole).alias("at")).where("at is not null").select(key, "cnt", "at.level", "at.node")
    best = top_n_per_group(pieces, ["level", "node"], [F.desc("cnt"), F.asc(key)], k)
    start = F.expr("shiftleft(node, level)")
    ends = best.select(key, "cnt", F.explode(F.sequence(start, start + F.expr("shiftleft(1L, level)") - 1)).alias("w"))
    return top_n_per_group(ends, ["w"], [F.desc("cnt"), F.asc(key)], k)


def top_n_per_group(df: DataFrame, group_cols, order_cols, n: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows per group in the given order, numbered from 1.

    ``row_number() <= n`` lets Spark insert a partial group limit before the
    shuffle, so a hot group sends at most ``n`` rows per input partition.
    """
    w = Window.partitionBy(*_keys(group_cols)).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def daily_top_k(df: DataFrame, key: str, k: int, ts: str = "ts", count_name: str = "count") -> DataFrame:
    """Top ``k`` keys per UTC day: day, rank, key, count (ties by smaller key)."""
    day = utc_day(F.unix_seconds(F.col(ts)))
    counts = df.filter(F.col(ts).isNotNull()).groupBy(day.alias("day"), key).agg(
        F.count(F.lit(1)).alias(count_name))
    return top_n_per_group(counts, ["day"], [F.desc(count_name), F.asc(key)], k).select(
        "day", "rank", key, count_name)


def ranking_report(top: DataFrame, key: str, count_name: str, rule_width: int,
                   time_col: str = "window_end") -> DataFrame:
    """One printable text block per window end from ranked rows.

    Lines: ``time: <window end as yyyy-MM-dd HH:mm:ss.S>``, then one
    ``No<rank>: <key>=<value> <count_name>=<count>`` per rank in order, then a rule
    of ``rule_width`` '=' characters. Each group holds at most k rows. The
    session must be in UTC.
    """
    line = F.format_string(f"No%d: {key}=%s {count_name}=%d", F.col("rank"), F.col(key).cast("string"),
                           F.col(count_name))
    grouped = top.groupBy(time_col).agg(F.array_sort(F.collect_list(F.struct("rank", line.alias("line")))).alias("lines"))
    body = F.array_join(F.transform("lines", lambda x: x["line"]), "\n")
    header = F.concat(F.lit("time: "), F.date_format(F.col(time_col), "yyyy-MM-dd HH:mm:ss.S"))
    return grouped.select(
        time_col,
        F.concat_ws("\n", header, body, F.lit("=" * rule_width)).alias("report"),
    )
