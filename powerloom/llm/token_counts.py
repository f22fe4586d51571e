"""Token counts of documents from remembered counts of their pieces.

A text is read piece by piece (see `piece_tokens`). A piece at the start of a
text stands alone; inside it, a piece carries the space before it. The
tokenizer counts a piece when it first occurs. Long texts are cut into chunks
at safe places, so the count of a text is the sum over its chunks.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from powerloom.llm.piece_tokens import byte_pieces
from powerloom.llm.storage import slices
from powerloom.sources.tables import read_table

# Characters of a chunk, which then runs on to the next safe cut.
CHUNK_CHARS = 1 << 16
CHUNK = re.compile(r"(?s).{%d}.*?\S(?= \S)" % CHUNK_CHARS)


def chunks(text: str) -> list[str]:
    """Cut a long text before single spaces between visible characters; the chunks join to the text."""
    if len(text) <= CHUNK_CHARS:
        return [text]
    found = CHUNK.findall(text)
    return [*found, text[sum(map(len, found)):]]


def count_batch(texts: list[str], tokenizer_path: str) -> np.ndarray:
    """Tokens of each text: sums of its chunk counts."""
    pieces = byte_pieces(tokenizer_path, "count")
    counts, ends = [0], []
    for text in texts:
        counts += [sum(pieces.values(chunk, inside=i > 0)) for i, chunk in enumerate(chunks(text))]
        ends.append(len(counts) - 1)
    return np.diff(np.cumsum(counts)[ends], prepend=0)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """`doc_id`, `n_bytes`, `n_tokens` and `over_limit` (more than `limit` tokens) of each row of `docs`.

    Counts are those of the byte-level BPE tokenizer file at `tokenizer_path`
    (the same path on every executor) without added special tokens. Null and
    empty texts have no bytes and no tokens; repeated rows are counted each;
    other columns are ignored.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")) \
        .select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n = count_batch(batch.column("text").to_pylist(), tokenizer_path)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(n, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def run_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of every document, with those over the usual context of 512 tokens marked."""
    return count_tokens(read_table(spark, base_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
