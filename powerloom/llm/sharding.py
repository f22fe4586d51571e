"""Even shards that keep linked documents together, by balanced label propagation.

Documents with equal texts are linked. Every document starts in a shard drawn
from its hash. In each round, linked documents ask to move to the shards where
most of their neighbours are, or, if those are full, to one with room for all
of them. A neighbourhood is described by its members per
shard, counted before any join, so a text with very many copies costs no more
than others. Quotas per shard grant only as many moves as keep the shards
even. A last step moves documents, unlinked ones first, until the counts of
the shards differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from powerloom.llm.storage import written
from powerloom.sources.tables import read_table

# Rows of one numbering window; their number grows with the table, their size does not.
WINDOW_ROWS = 20_000
# Bytes that a record takes besides its text.
RECORD_BYTES = 16


def fraction(*columns: Column | str) -> Column:
    """A number from 0 to 1 that depends on the hash of `columns` alone."""
    return F.pmod(F.xxhash64(*columns), F.lit(1_000_003)) / F.lit(1_000_003.0)


def lookup(values: list, index: Column) -> Column:
    """`values[index]` of a short list."""
    return F.get(F.array(*map(F.lit, values)), index)


def grants(requests: dict[tuple[int, int], int], sizes: list[int], room: float) -> list[float]:
    """Share of the moves into each shard that may go ahead, so that no shard outgrows `room`.

    Leaving documents make room, and how many leave depends on the other
    shards' grants; a few rounds from the cautious side settle that.
    """
    shards = range(len(sizes))
    wanted = [sum(n for (_, to), n in requests.items() if to == s) for s in shards]
    share = [0.0] * len(sizes)
    for _ in range(20):
        leaving = [sum(n * share[to] for (at, to), n in requests.items() if at == s) for s in shards]
        share = [min(1.0, max(0.0, room - sizes[s] + leaving[s]) / wanted[s]) if wanted[s] else 0.0 for s in shards]
    return share


def shard_sizes(rows: DataFrame, n_shards: int) -> list[int]:
    found = {r["shard"]: r["count"] for r in rows.groupBy("shard").count().collect()}
    return [found.get(s, 0) for s in range(n_shards)]


def propagate(linked: DataFrame, capacity: int, n_shards: int, rounds: int) -> DataFrame:
    """Let the rows of each `link` gather in few shards, none of which takes more than `capacity` linked rows."""
    for turn in range(rounds):
        sizes = shard_sizes(linked, n_shards)
        free = [capacity - n for n in sizes]
        roomy = [s for s in range(n_shards) if free[s] > 0] or [-1]
        places = linked.groupBy("link", "shard").agg(F.count("*").alias("n"))
        texts = places.groupBy("link").agg(F.sum("n").alias("copies"), F.collect_list(
            F.struct("n", F.xxhash64("link", "shard").alias("tie"), "shard")).alias("at"))
        # Shards with room for the other copies come first, then the fullest of the text; as many as its copies need.
        ranked = texts.withColumn("at", F.reverse(F.array_sort(F.transform("at", lambda x: F.struct(
            (F.col("copies") - x["n"] <= lookup(free, x["shard"])).alias("fits"), x["n"].alias("n"), x["tie"].alias("tie"), x["shard"].alias("shard")))))) \
            .withColumn("other", lookup(roomy, F.floor(fraction("link", F.lit(turn)) * len(roomy)).cast("int")))
        homes = ranked.select("link", F.when(~F.get("at", F.lit(0))["fits"] & (F.col("copies") <= lookup(free, F.col("other"))), F.array("other"))
                              .otherwise(F.slice("at.shard", F.lit(1), F.ceil(F.col("copies") / capacity).cast("int"))).alias("homes"))
        home = F.get("homes", F.floor(fraction("key", F.lit(-1)) * F.size("homes")).cast("int"))
        asked = written(linked.join(homes, "link").withColumn(
            "to", F.when(F.array_contains("homes", F.col("shard")), F.col("shard")).otherwise(home)).drop("homes"), "shard-requests")
        requests = {(r["shard"], r["to"]): r["count"]
                    for r in asked.where("`to` != shard").groupBy("shard", "to").count().collect()}
        linked = asked.withColumn("shard", F.when(
            fraction("key", F.lit(turn)) < lookup(grants(requests, sizes, capacity), F.col("to")), F.col("to"))
            .otherwise(F.col("shard"))).drop("to")
        if not requests:
            break
    return linked


def level(rows: DataFrame, n_shards: int) -> DataFrame:
    """Give the rows of each shard a `slot` from 0 and move what exceeds an even share to shards that lack rows."""
    sizes = shard_sizes(rows, n_shards)
    buckets = sum(sizes) // (n_shards * WINDOW_ROWS) + 1
    # Linked rows take the first slots, so that others move.
    bucket = F.pmod("key", F.lit(buckets)) + F.when(F.col("linked"), 0).otherwise(buckets)
    placed = rows.withColumn("bucket", bucket)
    counts = placed.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    before = counts.select("shard", "bucket", (F.sum("n").over(Window.partitionBy("shard").orderBy("bucket")) - F.col("n")).alias("before"))
    slotted = placed.withColumn("slot", F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("key", "doc_id"))) \
        .join(before, ["shard", "bucket"]).withColumn("slot", F.col("before") + F.col("slot") - 1)

    share, more = divmod(sum(sizes), n_shards)
    largest = set(sorted(range(n_shards), key=lambda s: -sizes[s])[:more])
    targets = [share + (s in largest) for s in range(n_shards)]
    surplus = [max(0, n - t) for n, t in zip(sizes, targets)]
    # Surplus rows are numbered over all shards and fill the free slots in that order.
    rank = F.col("slot") - lookup(targets, F.col("shard")) + lookup([sum(surplus[:s]) for s in range(n_shards)], F.col("shard"))
    to, slot, filled = F.col("shard"), F.col("slot"), 0
    for s in range(n_shards):
        if free := targets[s] - sizes[s] if targets[s] > sizes[s] else 0:
            here = (F.col("over") >= filled) & (F.col("over") < filled + free)
            to, slot = F.when(here, s).otherwise(to), F.when(here, F.col("over") - filled + sizes[s]).otherwise(slot)
            filled += free
    return slotted.withColumn("over", F.when(F.col("slot") >= lookup(targets, F.col("shard")), rank)) \
        .withColumns({"shard": to.cast("int"), "slot": slot.cast("long")}).drop("over", "bucket", "before")


def assign_shards(docs: DataFrame, n_shards: int = 40, rounds: int = 4) -> DataFrame:
    """`doc_id`, `size`, `text_crc32`, `shard`, `slot` of each row of `docs`; the counts of the shards differ by one at most.

    Null texts count as empty texts, which are equal and so linked like any
    others. Repeated rows take a slot each. Other columns are ignored.
    Documents without copies make room for those that gather. An empty table
    has no rows in the result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                       F.xxhash64(text).alias("hash"))
    rows = written(rows.select("doc_id", "size", "text_crc32", F.xxhash64("hash", "size", "text_crc32").alias("link"),
                               F.xxhash64("doc_id", "hash").alias("key"))
                   .withColumn("shard", F.pmod("key", F.lit(n_shards)).cast("int")), "shard-rows")
    copied = rows.groupBy("link").count().where("count > 1").select("link", F.lit(True).alias("linked"))
    rows = written(rows.join(copied, "link", "left").withColumn("linked", F.coalesce("linked", F.lit(False))), "shard-links")
    alone = rows.where("!linked")
    gathered = propagate(rows.where("linked"), max(1, rows.count() // n_shards), n_shards, rounds)
    return level(alone.unionByName(gathered), n_shards).select("doc_id", "size", "text_crc32", "shard", "slot")


def run_even_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 40 shards of equal row counts, copies together where the counts allow."""
    return assign_shards(read_table(spark, base_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
