"""Secret scans with a ledger of the texts that were scanned before.

A text version is addressed by the SHA-256 of its content. The ledger holds
one row per content and rule set with the secrets found in it. A scan reads
only contents that the ledger lacks under the current rules, each once however
many paths or versions hold it, and then joins the findings back to all paths.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from powerloom.llm.storage import slot_test, written
from powerloom.session import scratch_path
from powerloom.sources.store import read_if_exists
from powerloom.sources.tables import read_table


class Rule(NamedTuple):
    kind: str
    pattern: str
    group: int   # whose length counts
    least: int   # characters; shorter matches are dropped after they are consumed


RULES = (
    # Letters count in either case by Unicode's rules, which also take the Kelvin sign for a k and the long s for an s.
    Rule("assign", r"""(?iu)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    # A run is matched whole, so a least length inside the pattern drops the same matches.
    Rule("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
)
SPANS = "array<struct<start:int,rank:int,end:int>>"
LEDGER = f"blob string, rules string, spans {SPANS}"


def rules_version(rules: tuple[Rule, ...]) -> str:
    return hashlib.sha256(repr([tuple(r) for r in rules]).encode()).hexdigest()[:16]


def rule_spans(text: Column, rank: int, rule: Rule) -> Column:
    """Places of a rule's leftmost non-overlapping matches, in characters, end exclusive.

    Spark returns the matches and the stretches between them; their lengths
    add up to the places.
    """
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)).alias("counted"))

    def step(found: Column, part: Column) -> Column:
        start = found["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"))
        spans = F.when(F.length(part["counted"]) >= rule.least, F.concat(found["spans"], F.array(span))).otherwise(found["spans"])
        return F.struct(end.alias("at"), spans.cast(SPANS).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    return F.when(text.rlike(rule.pattern), F.aggregate(parts, start, step, lambda found: found["spans"])) \
        .otherwise(F.array().cast(SPANS))


def scan_versions(versions: DataFrame, ledger_dir: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """`doc_id`, `blob` and `spans` of each row of `versions` (`doc_id`, `text`), by way of the ledger at `ledger_dir`.

    Contents new to the ledger under these rules are scanned and appended.
    `spans` lists start, rank of the rule, and end in order. Null texts count
    as empty; repeated rows and null ids are reported like others.
    """
    spark, version = versions.sparkSession, rules_version(rules)
    texts = versions.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paths = written(texts.select("doc_id", F.sha2("text", 256).alias("blob")), "secret-paths")
    known = read_if_exists(spark, ledger_dir)
    unseen = paths.groupBy("blob").agg(F.min("doc_id").alias("holder"))
    if known is not None:
        unseen = unseen.join(known.where(F.col("rules") == version), "blob", "left_anti")
    # One holder's text stands for all copies. The small side is hashed, so texts are not sorted.
    held = texts.join(unseen.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("holder")) & (F.sha2("text", 256) == F.col("blob")))
    spans = F.array_sort(F.concat(*[rule_spans(F.col("text"), rank, rule) for rank, rule in enumerate(rules)]))
    # A repeated row holds its content twice.
    scanned = held.select("blob", F.lit(version).alias("rules"), spans.alias("spans")).dropDuplicates(["blob"])
    scanned.write.mode("append").parquet(ledger_dir)
    # Two scans at the same time may add the same content. Written, so that Spark can split the join where one content has very many paths.
    found = spark.read.schema(LEDGER).parquet(ledger_dir).where(F.col("rules") == version).dropDuplicates(["blob"]).drop("rules")
    return paths.join(written(found, "secret-findings"), "blob")


def redact(docs: DataFrame, found: DataFrame, mark: str = "[secret]") -> DataFrame:
    """`docs` with every found span of `text` replaced by `mark`; `n_chars`, where present, follows. Nothing else changes.

    Only texts that may hold a secret are moved to join their findings.
    """
    hits = written(found.where(F.size("spans") > 0).select("blob", "spans").dropDuplicates(["blob"]), "secret-hits")
    may_hold = slot_test(hits.select(F.xxhash64("blob").alias("key")))(F.xxhash64(F.sha2("text", 256)))
    text = F.col("row.text")

    def step(done: Column, span: Column) -> Column:
        kept = F.substr(text, done["at"] + 1, span["start"] - done["at"])
        new = span["start"] >= done["at"]
        return F.struct(F.greatest(span["end"], done["at"]).alias("at"),
                        F.when(new, F.concat(done["text"], kept, F.lit(mark))).otherwise(done["text"]).alias("text"))

    clean = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step,
                        lambda done: F.concat(done["text"], F.substr(text, done["at"] + 1)))
    hit = F.col("spans").isNotNull()
    joined = docs.where(may_hold).select(F.struct("*").alias("row")).join(hits, F.sha2(text, 256) == F.col("blob"), "left") \
        .withColumn("row", F.when(hit, F.col("row").withField("text", clean)).otherwise(F.col("row")))
    if "n_chars" in docs.columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        joined = joined.withColumn("row", F.when(hit, F.col("row").withField("n_chars", length)).otherwise(F.col("row")))
    return docs.where(~may_hold).union(joined.select("row.*"))


def run_secret_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in all documents, scanned with an empty ledger below the shared checkpoint folder.

    Per document: matches of each rule, their places as `kind:start:end`, and a digest of those places.
    """
    found = scan_versions(read_table(spark, base_dir, "documents"), scratch_path(spark, "secret-ledger"))
    kinds = F.array(*[F.lit(rule.kind) for rule in RULES])
    places = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")
    counts = [F.size(F.filter("spans", lambda s, rank=rank: s["rank"] == rank)).cast("long").alias(f"n_{rule.kind}")
              for rank, rule in enumerate(RULES)]
    return found.select("doc_id", *counts, F.sha2(places, 256).alias("base_sha256"), places.alias("spans"))
