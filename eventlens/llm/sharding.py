"""Even shards by consistent hashing with bounded loads.

Rows and shards have places on a ring, each shard at many of them. A row belongs
to the next shard clockwise. A full shard takes no more; what is left over goes
on clockwise to the next shard with room, so all shards end up with the same
number of rows, give or take one, and a change of the data moves few rows.

The ring is cut into sectors. Only their row counts are needed to decide which
part of which sector goes where; the rows then find their shard by their rank in
their sector.
"""

from __future__ import annotations

from bisect import bisect_left
from zlib import crc32

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SECTORS = 1 << 13
PLACES = 64


def ring(shards: int) -> list[tuple[int, int]]:
    """(sector, shard) of every shard's places, clockwise."""
    return sorted((crc32(f"{shard}/{place}".encode()) % SECTORS, shard) for shard in range(shards) for place in range(PLACES))


def share_out(counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """(sector, from rank, to rank, shard, first slot) pieces that fill every shard to its exact share."""
    places, total = ring(shards), sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    filled, pieces, left = [0] * shards, [], []

    def put(sector: int, start: int, shard: int) -> int:
        n = min(counts[sector] - start, room[shard] - filled[shard])
        if n:
            pieces.append((sector, start, start + n, shard, filled[shard]))
            filled[shard] += n
        return start + n

    for sector in sorted(counts):
        at = bisect_left(places, (sector, 0)) % len(places)
        start = put(sector, 0, places[at][1])
        if start < counts[sector]:
            left.append((sector, start, at))
    for sector, start, at in left:
        while start < counts[sector]:
            at = (at + 1) % len(places)
            start = put(sector, start, places[at][1])
    return pieces


def assign_shards(rows: DataFrame, shards: int, keys: list[str]) -> DataFrame:
    """The rows with ``shard`` (from 0) and ``slot`` (from 0 in each shard, without gaps).

    Shard sizes differ by one row at most. ``keys`` place a row on the ring and
    should tell most rows apart; nulls count as a value. Columns named shard,
    slot, sector or rank are replaced. Select what the shards need before the
    call: all columns are shuffled once.
    """
    rows = rows.drop("shard", "slot", "sector", "rank")
    placed = rows.withColumn("sector", F.pmod(F.xxhash64(*keys), F.lit(SECTORS)).cast("int"))
    counts = {r["sector"]: r["count"] for r in placed.groupBy("sector").count().collect()}
    pieces = share_out(counts, shards) or [(0, 0, 0, 0, 0)]
    table = F.from_json(F.lit(str([list(p) for p in pieces])), "array<array<bigint>>")
    plan = rows.sparkSession.range(1).select(F.explode(table).alias("p")).select(
        F.col("p")[0].cast("int").alias("of"), F.col("p")[1].alias("low"), F.col("p")[2].alias("high"), F.col("p")[3].cast("int").alias("shard"), F.col("p")[4].alias("slot")
    )
    ranked = placed.withColumn("rank", F.row_number().over(Window.partitionBy("sector").orderBy(*keys, *[c for c in rows.columns if c not in keys])) - 1)
    # The plan has at most a piece per sector and two per place on the ring.
    found = ranked.join(F.broadcast(plan), (F.col("sector") == F.col("of")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")))
    return found.select(*rows.columns, "shard", (F.col("slot") + F.col("rank") - F.col("low")).alias("slot"))
