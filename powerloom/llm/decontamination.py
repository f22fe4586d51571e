"""Training documents that hold items of a benchmark.

The items form a BM25 inverted index, and every passage of every document is a
query against it. An item's scores are shares of its own total, so one
threshold means the same for all: how much of the item's weight a passage
repeats. Retrieval follows block-max WAND. Items stand in blocks, each term
has its largest share in every block, and their sum over a passage bounds what
any item of the block can score. Only blocks whose bound reaches the threshold
are scored in full. What is retrieved must then share word shingles with the
item, in its question and in its answer.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from powerloom.llm.storage import text_key, without, written
from powerloom.sources.tables import read_table

K1, B = 1.2, 0.75
# Items of a block.
BLOCK = 8
# Bytes of benchmark text in an index. Larger benchmarks take several indexes, each with a pass over the documents.
INDEX_BYTES = 4 << 20
# Passages scored together.
PASSAGES = 256
SHINGLE = 5
# Documents whose passages are scored together.
DOCS = 64
# Bytes in lower case (A-Z), with ASCII marks as spaces.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def plain_words(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(PLAIN).split()


def parts(text: str) -> tuple[list[bytes], list[bytes]]:
    """Words of the question (up to the first question mark, or else the first line) and of the answer after it."""
    question, mark, answer = text.strip().partition("?" if "?" in text else "\n")
    return plain_words(question), plain_words(answer)


class Postings(NamedTuple):
    """Entries of all terms in one row, those of term `t` from `starts[t]` to `starts[t + 1]`."""
    starts: np.ndarray
    places: np.ndarray        # items, or blocks of items
    shares: np.ndarray        # of the item's total score; the largest one in a block

    def of(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each entry of the given terms, and which of them it belongs to."""
        counts = self.starts[terms + 1] - self.starts[terms]
        owner = np.repeat(np.arange(len(terms)), counts)
        return np.arange(len(owner)) + np.repeat(self.starts[terms] - np.cumsum(counts) + counts, counts), owner


class Index(NamedTuple):
    items: list[tuple]        # ids, question words, answer words
    terms: dict[bytes, int]
    scores: Postings
    bounds: Postings
    passage: int              # words of the longest item


def build_index(items: list[tuple]) -> Index:
    """Index of items (`ids`, question words, answer words) that have words."""
    items = sorted(items, key=lambda item: len(item[1]) + len(item[2]))
    counts = [Counter(question + answer) for _, question, answer in items]
    terms = {term: i for i, term in enumerate(dict.fromkeys(t for c in counts for t in c))}
    lengths = np.array([c.total() for c in counts])
    item = np.repeat(np.arange(len(items)), [len(c) for c in counts])
    term, tf = (np.fromiter(x, np.int64, len(item)) for x in ((terms[t] for c in counts for t in c), (n for c in counts for n in c.values())))
    n = np.bincount(term)[term]
    score = np.log1p((len(items) - n + 0.5) / (n + 0.5)) * tf * (K1 + 1) / (tf + K1 * (1 - B + B * lengths[item] / lengths.mean()))
    share = score / np.bincount(item, score)[item]
    order = np.argsort(term, kind="stable")
    term, item, share = term[order], item[order], share[order]
    first = np.flatnonzero(np.diff(term, prepend=-1) | np.diff(item // BLOCK, prepend=-1))
    ends = np.arange(len(terms) + 1)
    return Index(items, terms, Postings(np.searchsorted(term, ends), item, share),
                 Postings(np.searchsorted(term[first], ends), item[first] // BLOCK, np.maximum.reduceat(share, first)), int(lengths.max()))


def retrieve(index: Index, documents: list[list[bytes]], threshold: float) -> dict[tuple[int, int], float]:
    """Best score of each (document, item) with a passage that scores at least `threshold`.

    Passages are twice as long as the longest item and overlap by half, so
    each item lies in one whole.
    """
    terms = [np.fromiter(map(index.terms.get, words, repeat(-1)), np.int64, len(words)) for words in documents]
    steps = [np.arange(len(t)) // index.passage for t in terms]
    first = np.cumsum([0] + [len(t) // index.passage + 1 for t in terms])
    step = np.concatenate([s + f for s, f in zip(steps, first)])
    term = np.concatenate(terms)
    step, term = step[term >= 0], term[term >= 0]
    # A word is in the passage that begins with its step and in the one before, of the same document.
    earlier = ~np.isin(step, first)
    pairs = np.unique(np.concatenate([step, step[earlier] - 1]) * len(index.terms) + np.concatenate([term, term[earlier]]))
    passage, term = np.divmod(pairs, len(index.terms))
    found: dict[tuple[int, int], float] = {}
    cuts = np.searchsorted(passage, np.arange(0, first[-1] + PASSAGES, PASSAGES))
    for k, (i, j) in enumerate(zip(cuts, cuts[1:])):
        for (p, item), score in best_items(index, passage[i:j] - k * PASSAGES, term[i:j], threshold):
            key = int(np.searchsorted(first, p + k * PASSAGES, "right")) - 1, item
            found[key] = max(found.get(key, 0.0), score)
    return found


def best_items(index: Index, passage: np.ndarray, term: np.ndarray, threshold: float) -> Iterator[tuple[tuple[int, int], float]]:
    """(passage, item) and score of what reaches `threshold`; only blocks whose bound does are scored."""
    blocks = -(-len(index.items) // BLOCK)
    entry, owner = index.bounds.of(term)
    bounds = np.bincount(passage[owner] * blocks + index.bounds.places[entry], index.bounds.shares[entry], PASSAGES * blocks)
    hopeful = bounds >= threshold - 1e-9
    open_pairs = hopeful.reshape(PASSAGES, blocks).any(axis=1)[passage]
    passage, term = passage[open_pairs], term[open_pairs]
    entry, owner = index.scores.of(term)
    item = index.scores.places[entry]
    scored = hopeful[passage[owner] * blocks + item // BLOCK]
    keys, place = np.unique(passage[owner[scored]] * len(index.items) + item[scored], return_inverse=True)
    scores = np.bincount(place, index.scores.shares[entry[scored]], len(keys))
    for i in np.flatnonzero(scores >= threshold):
        yield divmod(int(keys[i]), len(index.items)), float(scores[i])


def overlap(part: list[bytes], words: list[bytes], known: dict[int, set]) -> tuple[int, int]:
    """Shingles of `part` that `words` holds, and all of them. `known` keeps the document's shingles by length."""
    size = min(SHINGLE, len(part))
    if not size:
        return 0, 0
    if size not in known:
        known[size] = set(zip(*[words[i:] for i in range(size)]))
    shingles = list(zip(*[part[i:] for i in range(size)]))
    return sum(s in known[size] for s in shingles), len(shingles)


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.7, similarity: float = 0.8) -> DataFrame:
    """One row per document and benchmark item found in it: `doc_id`, `text_key`, `item_id`, `score`, and both overlaps.

    An item counts as found if a passage scores `threshold`, `similarity` of
    the item's five-word shingles occur in the document, and question and
    answer each have at least half of theirs there. Parts of fewer words count
    as one shingle. Items without words match nothing; of items with
    equal text each is reported. A term's rarity is that in its index. Null texts hold nothing.
    """
    spark = docs.sparkSession
    distinct = written(benchmark.where("text IS NOT NULL").groupBy("text").agg(F.sort_array(F.collect_list("item_id")).alias("ids")), "benchmark-texts")
    size = distinct.agg(F.sum(F.octet_length("text") + 8 * F.size("ids"))).first()[0] or 0
    texts = docs.where("text IS NOT NULL").select("doc_id", text_key().alias("text_key"), "text")
    types = [docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()]
    schema = f"doc_id {types[0]}, text_key long, item_id {types[1]}, score double, question_overlap double, answer_overlap double"
    found = spark.createDataFrame([], schema)
    indexes = size // INDEX_BYTES + 1
    for number in range(indexes):
        rows = distinct.where(F.pmod(F.xxhash64("text"), F.lit(indexes)) == number).orderBy("text").collect()
        items = [item for row in rows if any((item := (row["ids"], *parts(row["text"])))[1:])]
        if items:
            finder = leak_finder(spark.sparkContext.broadcast(tuple(build_index(items))), threshold, similarity)
            found = found.union(written(texts.mapInArrow(finder, schema), "leaks-found"))
    return found


def leak_finder(shared, threshold: float, similarity: float):
    """Function of Arrow batches that finds the items of the broadcast index in each text."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Index(*shared.value)
        for batch in batches:
            rows = []
            for at in range(0, len(batch), DOCS):
                documents = [plain_words(text) for text in batch.column("text").slice(at, DOCS).to_pylist()]
                known: dict[int, dict] = {}
                for (document, item), score in retrieve(index, documents, threshold).items():
                    ids, *both = index.items[item]
                    (q, all_q), (a, all_a) = [overlap(part, documents[document], known.setdefault(document, {})) for part in both]
                    if q + a >= similarity * (all_q + all_a) and 2 * q >= all_q and 2 * a >= all_a:
                        rows += [(at + document, item_id, score, q / all_q if all_q else None, a / all_a if all_a else None) for item_id in ids]
            if rows:
                place, *columns = zip(*rows)
                hit = batch.select(["doc_id", "text_key"]).take(pa.array(place))
                names = ["item_id", "score", "question_overlap", "answer_overlap"]
                types = [None, pa.float64(), pa.float64(), pa.float64()]
                yield pa.RecordBatch.from_arrays([*hit.columns, *[pa.array(c, t) for c, t in zip(columns, types)]], ["doc_id", "text_key", *names])
    return find


def keep_clean(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`docs` without the rows that hold a benchmark item."""
    return without(docs, written(find_leaks(docs, benchmark).select("doc_id", "text_key").distinct(), "leaks"))


def run_benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items found in any document."""
    return find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark")).drop("text_key")
