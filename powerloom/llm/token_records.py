"""Token-id files of length-delimited binary records, with an offset index.

A record is one tokenized document:

    length     8 bytes   of the payload
    check      4 bytes   masked CRC-32 of the length bytes
    payload              whether the document has an id (1 byte), document id (8),
                         bytes per token id (1), token ids
    check      4 bytes   masked CRC-32 of the payload
    newline    1 byte    written by Spark's text writer after every row

All numbers are little-endian. Records lie in ascending order of document id,
missing ids first, within a file and from file to file. Spark's own writer puts the files down,
so they land on any file system that Spark can write, and a task that is run
again replaces its file. The index has the file, offset and length of each
record for reads in any order.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from powerloom.llm.piece_tokens import byte_pieces
from powerloom.llm.storage import slices
from powerloom.session import scratch_path
from powerloom.sources.tables import read_table

# Length and its check, payload check, start of the payload.
HEAD, CHECK, ID = "<QI", "<I", "<?qB"
INDEX_TYPE = "part int, offset long, length long, doc_id long, in_part long, n_tokens long, ids_crc32 long"
FILE_NUMBER = r"part-(\d+)"
# Mean bytes of text in a file. A file is read back as one value.
FILE_BYTES = 32 << 20


def masked_check(data: bytes) -> int:
    """CRC-32, rotated and shifted so that a check over bytes that hold checks stays meaningful."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: bytes, width: int) -> bytes:
    payload = struct.pack(ID, doc_id is not None, doc_id or 0, width) + ids
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack(CHECK, masked_check(length)), payload, struct.pack(CHECK, masked_check(payload))))


def parse(data: bytes | memoryview, offset: int) -> tuple[int | None, np.ndarray, int]:
    """Document id, token ids and end of the record at `offset`; fails on damaged records."""
    length, check = struct.unpack_from(HEAD, data, offset)
    begin = offset + struct.calcsize(HEAD)
    payload = data[begin:begin + length]
    if check != masked_check(data[offset:offset + 8]) or \
            struct.unpack_from(CHECK, data, begin + length)[0] != masked_check(payload):
        raise ValueError(f"damaged record at offset {offset}")
    known, doc_id, width = struct.unpack_from(ID, payload)
    return doc_id if known else None, np.frombuffer(payload, f"<u{width}", offset=struct.calcsize(ID)), begin + length + struct.calcsize(CHECK) + 1


def write_records(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0) -> None:
    """Tokenize the texts of `docs`, append `end_id` to each and write the record files to `folder`.

    Null texts count as empty, so their record holds `end_id` alone. Rows
    without a document id come first. They and repeated ids lie next to each
    other, ordered by text. Ids take two bytes each where the vocabulary allows
    it.
    """
    width = 2 if max(byte_pieces(tokenizer_path, "count").tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    kind, end = f"<u{width}", end_id.to_bytes(width, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = byte_pieces(tokenizer_path, kind)
        for batch in slices(batches):
            records = [frame(doc_id, b"".join(pieces.values(text) + [end]), width)
                       for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    files = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // FILE_BYTES + 1
    # The start of the text spreads rows without an id, however many there are.
    (texts.repartitionByRange(files, "doc_id", F.when(F.col("doc_id").isNull(), F.substring("text", 1, 64))).sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, "record binary")
     .select(F.col("record").cast("string")).write.text(folder))


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder) \
        .select(F.regexp_extract("path", FILE_NUMBER, 1).cast("int").alias("part"), "content")


def write_index(spark: SparkSession, folder: str, index_folder: str) -> DataFrame:
    """Read the record files back and write one index row per record: place, document id, and number and CRC-32 of its ids.

    The CRC-32 is over the ids as 32-bit numbers, whatever their width in the
    file. `start` is the number of ids in all records before.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                data, offset, before, rows = memoryview(data.as_buffer()), 0, 0, []
                while offset < len(data):
                    doc_id, ids, end = parse(data, offset)
                    rows.append((part, offset, end - offset, doc_id, before, len(ids), zlib.crc32(ids.astype("<u4"))))
                    before, offset = before + len(ids), end
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32()] + [pa.int64()] * 6)],
                        ["part", "offset", "length", "doc_id", "in_part", "n_tokens", "ids_crc32"])

    scanned = _files(spark, folder).mapInArrow(scan, INDEX_TYPE)
    scanned.write.parquet(index_folder)
    index = spark.read.schema(scanned.schema).parquet(index_folder)
    # One row per file, each of which holds many documents.
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("n")) \
        .select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return index.join(files, "part").withColumn("start", F.col("before") + F.col("in_part")).drop("before", "in_part")


def read_records(spark: SparkSession, folder: str, index: DataFrame) -> DataFrame:
    """`doc_id`, `start`, `n_tokens` and `ids` (little-endian 32-bit) of the records that `index` lists, in its order per file.

    `index` may be any selection or shuffle of the index; each file is read once.
    """
    wanted = index.groupBy("part").agg(F.collect_list(F.struct("offset", "start")).alias("places"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, places in zip(batch.column("content"), batch.column("places").to_pylist()):
                data, rows = memoryview(data.as_buffer()), []
                for place in places:
                    doc_id, ids, _ = parse(data, place["offset"])
                    rows.append((doc_id, place["start"], len(ids), ids.astype("<u4").tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.binary()])],
                    ["doc_id", "start", "n_tokens", "ids"])

    return _files(spark, folder).join(wanted, "part").select("content", "places") \
        .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def run_token_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token records below the shared checkpoint folder, then read them back into the index.

    Returns each document's first position in the whole id sequence, its
    number of ids and their CRC-32.
    """
    root = scratch_path(spark, "token-records")
    write_records(read_table(spark, base_dir, "documents"), os.path.join(root, "records"),
                  os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return write_index(spark, os.path.join(root, "records"), os.path.join(root, "index")).select("doc_id", "start", "n_tokens", "ids_crc32")
