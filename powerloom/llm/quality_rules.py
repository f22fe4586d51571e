"""Quality rules for documents by how far their text strays from its language.

Each document gets two histograms: shares of character classes, and shares of
the most common words and of all other words together. Both are compared with
the same histograms summed over all documents of the language by the
Jensen-Shannon distance (0 for equal shares, 1 for nothing in common). Short
texts have ragged histograms, so each distance counts from a least length on.
Plain counts of words, symbols and repetition go along and decide the coarsest
cases. All of it runs in Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from powerloom.llm.storage import written
from powerloom.sources.tables import read_table

WHITE = r"\x20\x09-\x0D"

# Frequent function words of each language.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "en": "the of and to in a is that for it as was with be by on not he this are or from at",
    "es": "de la que el en y a los se del las un por con no una su para es al lo",
    "fr": "de la le et les des en un du une que est pour qui dans par pas au sur ce avec",
}
WORD_LIST = sorted({word for words in COMMON_WORDS.values() for word in words.split()})

# Character classes of the first histogram; what none of them holds (other punctuation) is the last class.
CLASSES = {"lower": r"\p{Ll}", "upper": r"\p{Lu}", "digit": "0-9", "white": WHITE, "symbol": "#*$%&|<>"}


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once per row, however often `use` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a 3-word window found twice or more in the text."""
    def count(hashes: Column) -> Column:
        places = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twins = bind(places, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"])), lambda x: x["i"])))
        # Windows that overlap the one before add only their new words.
        covered = F.aggregate(twins, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
                              lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n")), lambda a: a["n"])
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered)

    windows = F.transform(F.slice(words, 3, F.greatest(F.size(words) - 2, F.lit(0))),
                          lambda w, i: F.xxhash64(F.get(words, i), F.get(words, i + 1), w))
    return bind(windows, count)


def word_counts(words: Column) -> Column:
    """The common words among `words` with their numbers, and the number of all others under the empty word."""
    return bind(F.filter(words, lambda w: w.isin(WORD_LIST)), lambda common: F.concat(
        F.transform(F.array_distinct(common),
                    lambda w: F.struct(w.alias("item"), (F.size(common) - F.size(F.array_remove(common, w))).alias("n"))),
        F.array(F.struct(F.lit("").alias("item"), (F.size(words) - F.size(common)).alias("n")))))


def measure(docs: DataFrame) -> DataFrame:
    """Counts and both histograms of each row of `docs`."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, f"[{WHITE}]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE}]"))
    measured = docs.select(
        "doc_id", F.when(F.col("lang").isin(*COMMON_WORDS), F.col("lang")).otherwise("").alias("lang"), F.length(text).alias("chars"),
        *[(F.length(text) - F.length(F.regexp_replace(text, f"[{members}]+", ""))).alias(name) for name, members in CLASSES.items()],
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
        bind(words, lambda w: F.struct(F.size(w).alias("n_words"), repeated_words(w).alias("n_repeat_words"), word_counts(w).alias("words"))).alias("w"))
    other = F.col("chars") - sum(F.col(name) for name in CLASSES)
    classes = F.array(*[F.struct(F.lit(name).alias("item"), F.col(name).alias("n")) for name in CLASSES],
                      F.struct(F.lit("other").alias("item"), other.alias("n")))
    return measured.select("doc_id", "lang", "w.n_words", (F.col("chars") - F.col("white")).alias("word_chars"), F.col("symbol").alias("n_symbols"),
                           "n_dup_lines", "w.n_repeat_words", "w.words", classes.alias("classes"))


def reference(measured: DataFrame, histogram: str) -> DataFrame:
    """Per language, the shares of a histogram summed over all its documents, as a map."""
    sums = measured.select("lang", F.explode(histogram)).groupBy("lang", "col.item").agg(F.sum("col.n").alias("n")).where("n > 0")
    entries = sums.groupBy("lang").agg(F.collect_list(F.struct("item", F.col("n").cast("double").alias("n"))).alias("e"), F.sum("n").alias("all"))
    return entries.select("lang", F.map_from_entries(F.transform("e", lambda x: F.struct(x["item"], x["n"] / F.col("all")))).alias(f"{histogram}_shares"))


def distance(histogram: Column | str, shares: Column | str) -> Column:
    """Jensen-Shannon distance between a document's counts and the reference shares; null without counts."""
    counts, shares = F.col(histogram), F.col(shares)
    total = F.aggregate(counts, F.lit(0).cast("long"), lambda a, x: a + x["n"])

    def part(a: Column, x: Column, total: Column) -> Column:
        p, q = x["n"] / total, F.coalesce(F.try_element_at(shares, x["item"]), F.lit(0.0))
        m = (p + q) / 2
        both = F.when(p > 0, p * F.log2(p / m)).otherwise(0.0) + F.when(q > 0, q * F.log2(q / m)).otherwise(0.0)
        return a + both - q

    # What the document lacks adds its whole reference share; the shares add up to 1.
    divergence = bind(total, lambda t: F.when(t > 0, F.aggregate(counts, F.lit(1.0), lambda a, x: part(a, x, t))))
    return F.sqrt(F.greatest(divergence, F.lit(0.0)) / 2)


def judge_quality(docs: DataFrame, least_chars: int = 200, least_words: int = 100,
                  most_class_distance: float = 0.25, most_word_distance: float = 0.27) -> DataFrame:
    """Counts, distances and verdict (`kept`) of each row of `docs` (`doc_id`, `text`, `lang`).

    `base_failed`: fewer than 50 words, or more than half of them inside
    repeated 3-word windows. Other rows are kept unless a histogram with at
    least `least_chars` characters or `least_words` words lies too far from
    its language. Ordinary prose of 100 words or more stays within a word
    distance of about 0.27 in each language; without any common word it is
    about 0.33. Null texts have no words and fail. Unknown or
    null languages share one reference. Repeated rows are judged each; other
    columns are ignored.
    """
    measured = written(measure(docs), "quality-measures")
    # One row per language of COMMON_WORDS, and one for the rest.
    classes, words = [F.broadcast(reference(measured, histogram)) for histogram in ("classes", "words")]
    judged = measured.join(classes, "lang", "left").join(words, "lang", "left").select(
        "*", distance("classes", "classes_shares").alias("class_distance"),
        F.when(F.col("words_shares").isNotNull(), distance("words", "words_shares")).alias("word_distance"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    far = (F.col("word_chars") >= least_chars) & (F.col("class_distance") > most_class_distance) | \
        (F.col("n_words") >= least_words) & (F.col("word_distance") > most_word_distance)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *[F.col(c).cast("long") for c in counts], failed.alias("base_failed"),
                         (~failed & ~F.coalesce(far, F.lit(False))).alias("kept"), "class_distance", "word_distance")


def run_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge every document against its language."""
    return judge_quality(read_table(spark, base_dir, "documents"))
