"""Byte-pair encoding and decoding that encodes repeated stretches of text once.

A rolling hash cuts texts where their content says so, hence equal stretches
in different documents fall into equal chunks. Documents that consist mostly of
repeated chunks send them through a shuffle that leaves one of each; that one
is encoded, and its tokens return to all places where it occurs. Other
documents are encoded where they are, since to move them would cost more than
their few repeated chunks.

A cut may fall into a word, whose tokens then depend on both sides. So the
word at each join is encoded anew from the text across it, reaching on over
further chunks until white space ends it on both sides, where the tokens agree
exactly with those of the chunks. This needs a tokenizer that never lets a
token span white space, and drops white space itself.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from powerloom.llm.piece_tokens import PieceTable, byte_alphabet
from powerloom.llm.storage import slices, written
from powerloom.llm.worker_state import remembered
from powerloom.sources.tables import read_table

# Mean bytes of a chunk.
CHUNK_BYTES = 1024
# Slots of the bitmap that tells which chunks occur more than once. A full bitmap costs shuffling, not correctness.
SLOTS = 1 << 24
# Control characters that Python counts as white space and tokenizers do not.
NOT_WHITE = "\x1c\x1d\x1e\x1f"


def cut(text: str) -> list[bytes]:
    """Chunks of the text in UTF-8, cut where the hash of the last 8 bytes falls into one of `CHUNK_BYTES` parts."""
    data = text.encode("utf-8", "surrogatepass")
    if len(data) <= 8:
        return [data]
    # One number for the bytes from each place on.
    windows = np.ndarray(len(data) - 8, "<u8", data, strides=(1,))
    ends = np.flatnonzero(windows * np.uint64(0x9E3779B97F4A7C15) < np.uint64((1 << 64) // CHUNK_BYTES)) + 8
    inside = [end for end in ends.tolist() if data[end] & 0xC0 != 0x80]  # not within a character
    return [data[a:b] for a, b in zip([0, *inside], [*inside, len(data)])]


def slot(chunk: bytes) -> int:
    return int.from_bytes(chunk[:8], "little") % SLOTS


class WordEncoder:
    """Token ids (binary) and decoded text under a tokenizer file, from one look at each distinct word."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.alphabet = byte_alphabet()
        self.table = PieceTable(self._word)
        self.marks = {mark: self.encode_whole(mark) for mark in ",."}
        self.tokens = [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())]

    def encode_whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<i4").tobytes()

    def _word(self, word: str) -> bytes:
        plain = self.tokenizer.normalizer.normalize_str(word)
        if plain.isalpha():  # one pre-token
            return np.array([t.id for t in self.tokenizer.model.tokenize(self.alphabet(plain))], "<i4").tobytes()
        # The normalizer may turn a letter into a letter and a mark, which then shares a pre-token with the comma.
        if word[-1] in self.marks and self.tokenizer.normalizer.normalize_str(word[:-1]).isalpha():
            return self.table[word[:-1]] + self.marks[word[-1]]
        return self.encode_whole(word)

    def encode(self, text: str) -> bytes:
        if any(c in text for c in NOT_WHITE):
            return self.encode_whole(text)
        return b"".join(map(self.table.__getitem__, text.split()))

    def decode(self, ids: np.ndarray) -> str:
        if self.tokenizer.decoder is not None:
            return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))  # the library joins tokens by spaces then


def word_encoder(path: str) -> WordEncoder:
    return remembered((path, "words"), lambda: WordEncoder(path))


def ends_of(chunk: str) -> tuple[str, str | None, str]:
    """A chunk's text before its first white space, from there to its last, and after it; without any, all is the first."""
    head = chunk.split(None, 1)[0] if chunk and not chunk[0].isspace() else ""
    if len(head) == len(chunk):
        return chunk, None, ""
    tail = chunk.rsplit(None, 1)[-1] if not chunk[-1].isspace() else ""
    return head, chunk[len(head):len(chunk) - len(tail)], tail


def join_chunks(encoder: WordEncoder, chunks: list[dict]) -> bytes:
    """Token ids of a text from its chunks in order, each with `head`, `ids` of its core (null without one) and `tail`."""
    found, open_word = [], ""
    for chunk in chunks:
        open_word += chunk["head"]
        if chunk["ids"] is not None:
            found += [encoder.encode(open_word), chunk["ids"]]
            open_word = chunk["tail"]
    return b"".join([*found, encoder.encode(open_word)])


def encoded_batch(encoder: WordEncoder, keys: pa.Array, name: str, found: list[bytes]) -> pa.RecordBatch:
    ids = [np.frombuffer(x, "<i4") for x in found]
    offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids) if ids else np.zeros(0, np.int32)))
    return pa.RecordBatch.from_arrays([keys, lists, pa.array(map(encoder.decode, ids), pa.string())], [name, "ids", "decoded"])


def repeated_slots(texts: DataFrame) -> np.ndarray:
    """Bitmap of the slots of all chunks that occur more than once."""
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array([xxhash.xxh3_128_digest(c) for text in batch.column("text").to_pylist() for c in cut(text)], pa.binary())], ["chunk"])

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array(map(slot, batch.column("chunk").to_pylist()), pa.int64())], ["slot"])

    repeated = texts.select("text").mapInArrow(hashes, "chunk binary").groupBy("chunk").count().where("count > 1").select("chunk")
    words = repeated.mapInArrow(slots, "slot long").groupBy((F.col("slot") / 64).cast("int").alias("word")) \
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 AS int))")).alias("bits")).toPandas()
    bitmap = np.zeros(SLOTS // 64, np.int64)
    bitmap[words["word"]] = words["bits"]
    return np.unpackbits(bitmap.view(np.uint8), bitorder="little").astype(bool)


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """`doc_id`, `ids` and `decoded` of each row of `docs`.

    Null texts count as empty and have no ids. Repeated rows are returned each;
    other columns are ignored. The tokenizer file must be at `tokenizer_path`
    on every executor.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    bitmap = docs.sparkSession.sparkContext.broadcast(np.packbits(repeated_slots(texts)))

    def is_shared(text: str, chunks: list[bytes], hashes: list[bytes]) -> bool:
        """Whether repeated chunks may fill half of a text. One with odd control characters has no safe joins and stays whole."""
        repeated = sum(len(c) for c, s in zip(chunks, map(slot, hashes)) if bitmap.value[s >> 3] >> (7 - (s & 7)) & 1)
        return 2 * repeated > sum(map(len, chunks)) and not any(c in text for c in NOT_WHITE)

    def encode_alone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        for batch in slices(batches):
            listed = batch.column("text").to_pylist()
            alone = [i for i, text in enumerate(listed) if not is_shared(text, chunks := cut(text), list(map(xxhash.xxh3_128_digest, chunks)))]
            yield encoded_batch(encoder, batch.column("doc_id").take(pa.array(alone, pa.int64())), "doc_id", [encoder.encode(listed[i]) for i in alone])

    def shared_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for i, text in enumerate(batch.column("text").to_pylist()):
                chunks = cut(text)
                if is_shared(text, chunks, hashes := list(map(xxhash.xxh3_128_digest, chunks))):
                    whole = xxhash.xxh3_128_digest(b"".join(chunks))
                    rows += [(i, whole, place, h, chunk.decode("utf-8", "surrogatepass")) for place, (h, chunk) in enumerate(zip(hashes, chunks))]
            if rows:
                at, *columns = zip(*rows)
                types = [pa.binary(), pa.int32(), pa.binary(), pa.string()]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(at)), *[pa.array(c, t) for c, t in zip(columns, types)]],
                                                 ["doc_id", "whole", "place", "chunk", "text"])

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        for batch in slices(batches):
            heads, cores, tails = zip(*map(ends_of, batch.column("text").to_pylist())) if len(batch) else ((), (), ())
            ids = [None if core is None else encoder.encode(core) for core in cores]
            yield pa.RecordBatch.from_arrays([batch.column("chunk"), pa.array(heads, pa.string()), pa.array(ids, pa.binary()), pa.array(tails, pa.string())],
                                             ["chunk", "head", "ids", "tail"])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        for batch in slices(batches):
            found = [join_chunks(encoder, sorted(chunks, key=lambda c: c["place"])) for chunks in batch.column("chunks").to_pylist()]
            yield encoded_batch(encoder, batch.column("whole"), "whole", found)

    alone = texts.mapInArrow(encode_alone, f"doc_id {id_type}, ids array<int>, decoded string")
    placed = written(texts.mapInArrow(shared_chunks, f"doc_id {id_type}, whole binary, place int, chunk binary, text string"), "shared-chunks")
    encoded = placed.groupBy("chunk").agg(F.first("text").alias("text")).mapInArrow(encode_chunks, "chunk binary, head string, ids binary, tail string")
    repaired = placed.select("whole", "place", "chunk").distinct().join(encoded, "chunk") \
        .groupBy("whole").agg(F.collect_list(F.struct("place", "head", "ids", "tail")).alias("chunks")) \
        .mapInArrow(repair, "whole binary, ids array<int>, decoded string")
    return alone.unionByName(placed.where("place = 0").select("doc_id", "whole").join(repaired, "whole").drop("whole"))


def run_chunk_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode and decode every document: number of tokens, and SHA-256 of the ids as text and of the decoded text."""
    found = encode_documents(read_table(spark, base_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
