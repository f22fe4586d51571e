"""Language identification that weighs a text against where it was found.

Three kinds of evidence are combined by Bayes' rule:

- the text: character trigram likelihoods under one model per language, counted
  over all texts that declare the language;
- the declared language of the markup or metadata, as reliable as declarations
  prove to be over the whole table;
- the address: a prior per host, smoothed towards that of its address suffix
  (`com`, `de`), which is smoothed towards the whole table. A record's own text
  does not count towards its host's prior.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from powerloom.llm.storage import slices, text_key, without, written
from powerloom.sources.tables import read_table

# Share of all declarations that a language needs to get a model; bounds the number of models.
MIN_SHARE = 1 / 500
# First letters of codes that declare no language: undetermined, no linguistic content, placeholder.
NO_LANGUAGE = ("un", "zx", "xx")
# Hashed trigrams of a model; its size is this times the number of languages.
BUCKETS = 1 << 16
# A character lies in three trigrams, which are therefore no independent witnesses.
TRIGRAM_WEIGHT = 1 / 3
# Records that the prior of the next wider level counts for.
SMOOTHING = 20.0
UNKNOWN = "und"


def trigrams(text: str) -> np.ndarray:
    """Buckets of the byte trigrams of the lower-cased text, framed by spaces and without digits, which no language owns."""
    b = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)
    b = b[(b < ord("0")) | (b > ord("9"))].astype(np.uint32)
    return ((b[:-2] * 0x9E3779B1 + b[1:-1] * 0x85EBCA6B + b[2:] * 0xC2B2AE35) >> 16).astype(np.uint16)


def declared_languages(records: DataFrame) -> tuple[str, ...]:
    """Codes of the languages that enough of all `records` declare."""
    counts = {r["declared"]: r["count"] for r in records.where(F.col("declared").rlike("^[a-z]{2}$") & ~F.col("declared").isin(*NO_LANGUAGE)).groupBy("declared").count().collect()}
    return tuple(sorted(code for code, n in counts.items() if n >= MIN_SHARE * sum(counts.values())))


def trigram_model(records: DataFrame, languages: tuple[str, ...]) -> np.ndarray:
    """Log-likelihood of each bucket (rows) under each language (columns), from all records that declare one."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in slices(batches):
            for declared, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counts[languages.index(declared)] += np.bincount(trigrams(text), minlength=BUCKETS)
        language, bucket = counts.nonzero()
        yield pa.RecordBatch.from_arrays([pa.array(language), pa.array(bucket), pa.array(counts[language, bucket])], ["language", "bucket", "n"])

    counted = (records.where(F.col("declared").isin(*languages)).select("declared", "text")
               .mapInArrow(count, "language long, bucket long, n long")
               .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.full((BUCKETS, len(languages)), 0.5)
    counts[counted["bucket"], counted["language"]] += counted["n"]
    return np.log(counts / counts.sum(axis=0)).astype(np.float32)


def text_evidence(records: DataFrame, model: np.ndarray, languages: tuple[str, ...]) -> DataFrame:
    """Add `likelihoods` (log, per language) and `by_text`, the place of the likeliest language.

    `by_text` is null for texts without a letter and for those that fit every
    model worse than evenly strewn trigrams do.
    """
    shared = records.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in records.columns if c != "text"]
    schema = ", ".join(f"`{c}` {records.schema[c].dataType.simpleString()}" for c in kept)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            likelihoods, best = [], []
            for text in batch.column("text").to_pylist():
                found = trigrams(text)
                sums = shared.value[found].sum(axis=0, dtype=np.float64)
                known = sums.max() > -len(found) * math.log(BUCKETS) and any(map(str.isalpha, text))
                likelihoods.append((sums * TRIGRAM_WEIGHT if known else np.zeros(len(languages))).tolist())
                best.append(int(sums.argmax()) if known else None)
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(likelihoods, pa.list_(pa.float64())), pa.array(best, pa.int32())],
                                             [*kept, "likelihoods", "by_text"])

    return records.mapInArrow(score, f"{schema}, likelihoods array<double>, by_text int")


def numbers(values) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def smoothed(counts: Column, prior: Column) -> Column:
    """Shares of `counts`, as if `SMOOTHING` more records had come in the shares of `prior`."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, n: a + n)
    return F.zip_with(counts, prior, lambda n, p: (n + SMOOTHING * p) / (total + SMOOTHING))


def identify_languages(records: DataFrame, languages: tuple[str, ...] | None = None) -> DataFrame:
    """Add `language`, `confidence` and `accepted` to `records` and drop their `text`.

    `records` has `text`, `declared` (language code), `host` and `suffix`, all
    of which may be null; other columns pass through. `languages` are by
    default those declared often enough in `records`. A record is accepted if
    its text fits one of them and the evidence leaves one above even odds.
    Texts without letters and texts unlike all languages are `und`. Repeated
    rows are judged each. Where no language is declared, all records are `und`.
    """
    records = records.withColumns({"text": F.coalesce("text", F.lit("")), "host": F.coalesce("host", F.lit("")), "suffix": F.coalesce("suffix", F.lit("")),
                                   "declared": F.lower(F.substring(F.coalesce("declared", F.lit("")), 1, 2))})
    languages = declared_languages(records) if languages is None else languages
    if not languages:
        return records.drop("text").withColumns({"language": F.lit(UNKNOWN), "confidence": F.lit(0.0), "accepted": F.lit(False)})
    size = len(languages)
    seen = written(text_evidence(records, trigram_model(records, languages), languages), "language-evidence")

    # How often texts of each language declare each language, another one or none.
    codes = [*languages, "", "other"]
    code = F.when(F.col("declared").isin(*languages, ""), F.col("declared")).otherwise("other")
    stated = np.ones((len(codes), size))
    for row in seen.where("by_text IS NOT NULL").groupBy(code.alias("code"), "by_text").count().collect():
        stated[codes.index(row["code"]), row["by_text"]] += row["count"]
    overall = (stated - 1).sum(axis=0) + 1
    stated = np.log(stated / stated.sum(axis=0))
    declared = F.get(F.array(*map(numbers, stated)), F.array_position(F.array(*map(F.lit, codes)), code).cast("int") - 1)

    votes = F.array(*[F.sum(F.when(F.col("by_text") == i, 1.0).otherwise(0.0)) for i in range(size)])
    hosts = written(seen.groupBy("suffix", "host").agg(votes.alias("host_votes")), "host-votes")
    suffix_votes = F.array(*[F.sum(F.get("host_votes", F.lit(i))) for i in range(size)])
    suffixes = hosts.groupBy("suffix").agg(smoothed(suffix_votes, numbers(overall / overall.sum())).alias("suffix_prior"))
    own = F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda i: F.when(F.col("by_text") == i, 1.0).otherwise(0.0))
    # Written, so that Spark can split the join where one host has very many records.
    priors = written(hosts.join(suffixes, "suffix"), "host-priors")
    placed = seen.join(priors, ["suffix", "host"]) \
        .withColumn("others", F.zip_with("host_votes", own, lambda n, o: n - o)) \
        .withColumn("prior", F.when(F.col("host") == "", F.col("suffix_prior")).otherwise(smoothed(F.col("others"), F.col("suffix_prior"))))

    joint = F.zip_with(F.zip_with("likelihoods", "prior", lambda a, p: a + F.log(p)), declared, lambda a, b: a + b)
    weighed = placed.withColumn("joint", joint).withColumn("top", F.array_max("joint")) \
        .withColumn("confidence", 1 / F.aggregate("joint", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("top"))))
    best = F.get(F.array(*map(F.lit, languages)), F.array_position("joint", F.col("top")).cast("int") - 1)
    return weighed.select(*[c for c in records.columns if c != "text"], F.when(F.col("by_text").isNotNull(), best).otherwise(UNKNOWN).alias("language"), "confidence",
                          (F.col("by_text").isNotNull() & (F.col("confidence") > 0.5)).alias("accepted"))


def document_records(docs: DataFrame) -> DataFrame:
    """Documents as records: their metadata declares the language, their source stands for the host."""
    return docs.select("doc_id", text_key().alias("text_key"), "text", F.col("lang").alias("declared"), F.col("source").alias("host"), F.lit(None).cast("string").alias("suffix"))


def page_records(pages: DataFrame) -> DataFrame:
    """Web pages as records: visible text, language of the markup, host and address suffix."""
    host = F.regexp_extract("url", r"^[a-z]+://(?:www\.|m\.)?([^/:?#]+)", 1)
    return pages.select("page_id", F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<[^>]*>", " ").alias("text"),
                        F.regexp_extract("html", r"""(?i)<html[^>]*\blang=["']?([a-z-]+)""", 1).alias("declared"),
                        host.alias("host"), F.regexp_extract(host, r"\.([^.]+)$", 1).alias("suffix"))


def keep_identified(docs: DataFrame) -> DataFrame:
    """`docs` without the rows whose language cannot be told."""
    return without(docs, written(identify_languages(document_records(docs)).where("!accepted").select("doc_id", "text_key"), "language-rejects"))


def run_corpus_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document and every web page, which share text models and declaration statistics.

    A row has either a `doc_id` or a `page_id`.
    """
    records = document_records(read_table(spark, base_dir, "documents")).drop("text_key") \
        .unionByName(page_records(read_table(spark, base_dir, "pages")), allowMissingColumns=True)
    return identify_languages(records).select("doc_id", "page_id", "language", "confidence", "accepted", "declared", "host")
