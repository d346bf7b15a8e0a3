"""Shards of equal row counts from a consistent-hash ring with bounded loads.

Every shard has many virtual nodes on a ring of fixed places. A document's
``doc_id`` names its place, and it belongs to the shard whose node comes next
clockwise. A shard takes no more than its share of the rows; documents that find it
full go on clockwise to the next shard with room. So counts differ by one at most,
and another number of shards moves few documents beyond those it must move.

Documents arrive place by place, so all of a place take the same way round the ring,
and only the counts of places are needed to know where each row ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scriptorium.session import run_dir
from scriptorium.tables import read_table

#: Places on the ring; virtual nodes of each shard.
PLACES, NODES = 4096, 256

#: Rows of one place that are ranked in one task; a place with more is split.
RANKED = 5_000_000

#: Repeats of one row that are written out from one array.
REPEATS = 100_000


def ring(spark: SparkSession, shards: int) -> DataFrame:
    """(place, route): for each place, all shards in the order in which their nodes follow clockwise.

    The nodes of a shard do not depend on the number of shards.
    """
    nodes = spark.range(shards * NODES).select((F.col("id") % shards).cast("int").alias("shard"), F.expr(f"id div {shards}").alias("node"))
    nodes = nodes.select("shard", F.pmod(F.xxhash64("shard", "node"), F.lit(PLACES)).alias("at")).distinct()
    own = Window.partitionBy("shard")
    before = F.coalesce(F.lag("at").over(own.orderBy("at")), F.max("at").over(own) - PLACES)
    # Each node serves the places behind it, back to the shard's node before.
    served = nodes.withColumn("before", before).select("shard", "at", F.explode(F.sequence(F.col("before") + 1, "at")).alias("spot"))
    place = F.pmod("spot", F.lit(PLACES)).alias("place")
    order = F.struct((F.col("at") - F.col("spot")).alias("away"), F.xxhash64("at", "shard").alias("tie"), "shard")
    return served.select(place, order.alias("next")).groupBy("place").agg(F.array_sort(F.collect_list("next"))["shard"].alias("route"))


def _fill(cells: Column, total: int, shards: int) -> Column:
    """Where the rows of each cell go when all cells arrive in turn.

    For every cell: its place, part and spans. A span (shard, until, base) says that the
    cell's rows before rank ``until`` go to ``shard``, each to slot ``base`` + rank.
    """
    most = lambda shard: F.lit(total // shards) + F.when(shard < total % shards, 1).otherwise(0)
    spans = F.array().cast("array<struct<shard:int,until:bigint,base:bigint>>")

    def arrive(state: Column, cell: Column) -> Column:
        def enter(s: Column, shard: Column) -> Column:
            load = F.get(s["loads"], shard)
            taken = F.least(cell["rows"] - s["placed"], most(shard) - load)
            span = F.struct(shard.alias("shard"), (s["placed"] + taken).alias("until"), (load - s["placed"]).alias("base"))
            loads = F.transform(s["loads"], lambda n, i: F.when(i == shard, n + taken).otherwise(n))
            entered = F.struct((s["placed"] + taken).alias("placed"), loads.alias("loads"), F.concat(s["spans"], F.array(span)).alias("spans"))
            return F.when(taken > 0, entered).otherwise(s)

        start = F.struct(F.lit(0).cast("long").alias("placed"), state["loads"].alias("loads"), spans.alias("spans"))
        end = F.aggregate(cell["route"], start, enter)
        placed = F.struct(cell["place"].alias("place"), cell["part"].alias("part"), end["spans"].alias("spans"))
        return F.struct(end["loads"].alias("loads"), F.concat(state["placed"], F.array(placed)).alias("placed"))

    none = F.array().cast("array<struct<place:bigint,part:bigint,spans:array<struct<shard:int,until:bigint,base:bigint>>>>")
    empty = F.struct(F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"), none.alias("placed"))
    return F.aggregate(cells, empty, arrive, lambda state: state["placed"])


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every row of ``docs`` (doc_id, text).

    ``size`` is the text's UTF-8 bytes plus one; a NULL text counts as empty. ``slot``
    counts each shard's rows from 0 without gaps. Shards differ by one row at most. Rows
    without doc_id, and different texts under one doc_id, share a place on the ring but
    are rows of their own, as are exact repeats. An empty table gives no rows.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "shards")
    text = F.coalesce("text", F.lit("")).cast("binary")
    row = ["doc_id", "size", "text_crc32"]
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    # Exact repeats are counted before the shuffle and written out again at the end.
    rows.groupBy(*row).agg(F.count("*").alias("repeats")).write.parquet(folder)
    rows = spark.read.parquet(folder).withColumn("place", F.pmod(F.xxhash64("doc_id"), F.lit(PLACES)))
    total = rows.agg(F.sum("repeats")).first()[0] or 0

    parts = rows.groupBy("place").agg(F.ceil(F.sum("repeats") / RANKED).alias("parts"))  # one row for each place
    rows = rows.join(F.broadcast(parts), "place").withColumn("part", F.pmod(F.xxhash64(*row), F.col("parts")))
    cells = rows.groupBy("place", "part").agg(F.sum("repeats").alias("rows")).join(F.broadcast(ring(spark, shards)), "place")
    turn = F.struct(F.xxhash64("place", "part").alias("turn"), "place", "part", "rows", "route")
    filled = cells.agg(F.array_sort(F.collect_list(turn)).alias("cells")).select(F.inline(_fill(F.col("cells"), total, shards)))

    before = Window.partitionBy("place", "part").orderBy(*row)
    ranked = rows.withColumn("end", F.sum("repeats").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    placed = ranked.join(F.broadcast(filled), ["place", "part"])
    placed = placed.withColumn("first", F.explode(F.sequence(F.col("end") - F.col("repeats"), F.col("end") - 1, F.lit(REPEATS))))
    placed = placed.withColumn("rank", F.explode(F.sequence("first", F.least(F.col("first") + REPEATS, "end") - 1)))
    placed = placed.withColumn("span", F.get(F.filter("spans", lambda s: s["until"] > F.col("rank")), F.lit(0)))
    return placed.select(*row, "span.shard", (F.col("span.base") + F.col("rank")).alias("slot"))


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 16 shards whose row counts differ by one at most."""
    placed = assign_shards(read_table(spark, tables, "documents"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
