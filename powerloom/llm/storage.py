"""Intermediate tables of the corpus jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from powerloom.session import scratch_path

# Slots of the bitmaps that tell which rows need a join.
SLOTS = 1 << 21


def written(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a fresh folder below the session's shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs no recomputation. The folder belongs to the run; the
    returned frame reads it lazily, so its removal is left to whoever manages
    the checkpoint folder.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The rows of `batches` in smaller batches, so that Python objects are held for few texts at a time."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def text_key() -> Column:
    """Hash that tells apart rows of one document id with different texts; null texts have one too."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def slot_test(keys: DataFrame) -> Callable[[Column], Column]:
    """A test of numbers that holds for every one of `keys` (`key`, hashes) and for few others.

    The keys' slots form a bitmap of fixed size. With very many keys most slots
    are taken; whoever uses the test must then do more work, but gets the same
    result.
    """
    slot = lambda key: F.pmod(key, F.lit(SLOTS))
    words = keys.select(slot(F.col("key")).alias("slot")).groupBy(F.shiftright("slot", 6).alias("word")) \
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 AS int))")).alias("bits")).toPandas()
    bitmap = np.zeros(SLOTS // 64, np.int64)
    bitmap[words["word"]] = words["bits"]
    stored = written(keys.sparkSession.createDataFrame(pa.table({"bits": [bitmap]})), "slots").scalar()
    return lambda key: F.getbit(F.get(stored, F.shiftright(slot(key), 6).cast("int")), slot(key) % 64) == 1


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Rows of `docs` that `dropped` (`doc_id`, `text_key`) does not list, null ids included; columns stay as they are.

    Texts are long, so nearly all are judged where they are. A first test tells
    which rows may be listed. Of the rows that it holds for, a second one tells
    which may still stay. Only what passes both is joined with the list.
    """
    key = F.xxhash64("id", "key")
    listed = dropped.select("doc_id", "text_key", F.xxhash64("doc_id", "text_key").alias("key"))
    missing = lambda rows: rows.join(listed.select("doc_id", "text_key"), F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key")), "left_anti")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), text_key().alias("key"))
    may_go = slot_test(listed)(key)
    may_stay = slot_test(missing(rows.where(may_go).select("id", "key")).select(key.alias("key")))(key)
    return rows.where(~may_go).union(missing(rows.where(may_go & may_stay))).select("row.*")
