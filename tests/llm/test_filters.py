"""Language, near-copies, benchmark items, secrets and quality of made-up documents."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from powerloom.llm import decontamination, language_id, near_copies, quality_neighbours, quality_rules
from powerloom.operators.graph import union_find


def test_languages_on_sample_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    got = language_id.identify_languages(language_id.document_records(docs)).toPandas()
    assert (got["declared"] == got["language"]).mean() > 0.98


def test_host_prior_decides_between_equal_texts(spark):
    records = [("der und die das in", "de", "a.de", "de")] * 30 + [("the and of that in", "en", "b.com", "com")] * 30 + \
        [("in", None, "a.de", "de"), ("in", None, "b.com", "com")]
    df = spark.createDataFrame(records, "text string, declared string, host string, suffix string")
    got = {r.host: r.language for r in language_id.identify_languages(df).where("declared = ''").collect()}
    assert got == {"a.de": "de", "b.com": "en"}


def test_languages_come_from_declarations(spark):
    # Made-up sentences; Dutch gets a model because the table declares it.
    said = {"de": "der Hund und die Katze sind nicht in dem Haus", "nl": "de hond en de kat zijn niet in het huis", "en": "the dog and the cat are not in the house"}
    records = [(text, code, None, None) for code, text in said.items() for _ in range(20)] + [(text, None, None, None) for text in said.values()] + [("x", "xx", None, None)]
    df = spark.createDataFrame(records, "text string, declared string, host string, suffix string")
    got = language_id.identify_languages(df).where("declared = ''").collect()
    assert sorted(r.language for r in got) == sorted(said)
    none = language_id.identify_languages(df.withColumn("declared", language_id.F.lit(None).cast("string"))).collect()
    assert len(none) == len(records) and {(r.language, r.accepted) for r in none} == {("und", False)}


def test_language_evidence_equals_bayes_by_hand(spark):
    r, languages = np.random.default_rng(6), ("de", "en")
    words = {"de": "der die und nicht haus wald".split(), "en": "the and not house wood of".split()}
    records = []
    for i in range(120):
        spoken = languages[i % 2]
        text = " ".join(r.choice(words[spoken], 2))
        records.append((i, text, [spoken, None, "de", "pl"][r.integers(0, 4)], ["a.de", "b.de", "c.com", None][r.integers(0, 4)]))
    df = spark.createDataFrame(records, "id int, text string, declared string, host string") \
        .withColumn("suffix", language_id.F.substring_index("host", ".", -1))
    got = {x.id: x for x in language_id.identify_languages(df, languages).collect()}

    grams = [language_id.trigrams(text) for _, text, _, _ in records]
    model = []
    for code in languages:
        counts = Counter(g for x, found in zip(records, grams) if x[2] == code for g in found.tolist())
        model.append((counts, counts.total() + language_id.BUCKETS / 2))
    fits = [[sum(math.log((counts[g] + 0.5) / total) for g in found.tolist()) for counts, total in model] for found in grams]
    top = [int(np.argmax(f)) for f in fits]
    said = [x[2] if x[2] in (*languages, None) else "other" for x in records]
    overall = [top.count(0) + 1, top.count(1) + 1]
    smooth = lambda votes, prior: [(v + 20 * p) / (sum(votes) + 20) for v, p in zip(votes, prior)]
    for at, (i, _, _, host) in enumerate(records):
        suffix = host and host.split(".")[1]
        held = [j for j, x in enumerate(records) if (x[3] and x[3].split(".")[1]) == suffix]
        prior = smooth([sum(top[j] == k for j in held) for k in (0, 1)], [n / sum(overall) for n in overall])
        if host:
            prior = smooth([sum(top[j] == k for j in held if records[j][3] == host and j != at) for k in (0, 1)], prior)
        stated = [(1 + sum(s == said[at] and t == k for s, t in zip(said, top))) / (4 + top.count(k)) for k in (0, 1)]
        odds = [math.exp(f / 3 - max(fits[at]) / 3) * p * s for f, p, s in zip(fits[at], prior, stated)]
        assert got[i].confidence == pytest.approx(max(odds) / sum(odds), abs=1e-3)
        assert got[i].language == languages[int(np.argmax(odds))]


def test_group_links_connect_what_brute_force_connects():
    rng = np.random.default_rng(3)
    for size in (2, 40, 2500):
        values = rng.integers(0, 2 ** 63, 12).astype(np.uint64)[rng.integers(0, 12, size)]
        for _ in range(9):
            values = values ^ ((np.uint64(1) << rng.integers(0, 64, size).astype(np.uint64)) * (rng.random(size) < 0.4).astype(np.uint64))
        values = np.unique(values)
        a, b = np.nonzero(np.triu(np.bitwise_count(values[:, None] ^ values) <= 3, 1))
        got = near_copies.group_links(values, 3)
        assert union_find(zip(*[x.tolist() for x in got])) == union_find(zip(values[a].tolist(), values[b].tolist()))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    got = {r.node: r.root for r in near_copies.components(links).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def brute_retrieve(items, documents, threshold):
    """Scores by the BM25 formula, of every item for every passage."""
    counts = [Counter(q + a) for _, q, a in items]
    mean, held = sum(c.total() for c in counts) / len(counts), Counter(t for c in counts for t in c)
    shares = []
    for c in counts:
        score = {t: math.log(1 + (len(items) - held[t] + 0.5) / (held[t] + 0.5)) * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * c.total() / mean)) for t, n in c.items()}
        shares.append({t: s / sum(score.values()) for t, s in score.items()})
    step, found = max(c.total() for c in counts), {}
    for d, words in enumerate(documents):
        for at in range(0, len(words) + 1, step):
            passage = set(words[at:at + 2 * step])
            for i, share in enumerate(shares):
                if (score := sum(s for t, s in share.items() if t in passage)) >= threshold:
                    found[d, i] = max(found.get((d, i), 0), score)
    return found


def test_index_finds_what_scoring_everything_finds(monkeypatch):
    monkeypatch.setattr(decontamination, "PASSAGES", 4)
    r = np.random.default_rng(4)
    text = lambda n: [b"%d" % w for w in r.zipf(1.3, n) % 300]
    items = [([i], text(n), text(n)) for i, n in enumerate(sorted(r.integers(1, 12, 30).tolist()))]
    documents = [text(200), [], text(3), [*text(50), *items[20][1], *items[20][2], *text(40)], *[text(30) for _ in range(20)]]
    got, want = decontamination.retrieve(decontamination.build_index(items), documents, 0.4), brute_retrieve(items, documents, 0.4)
    assert got.keys() == want.keys() and len(want) > 20 and got == pytest.approx(want)


def brute_spans(text):
    assign = re.finditer(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.I)
    found = [(m.start(), 0, m.end()) for m in assign if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16])


def test_long_texts_without_function_words_fall(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text", "lang")
    good = {r.doc_id for r in spark.read.parquet(f"{sf01}/labels.parquet").where("quality = 1").collect()}
    prose = {lang: [] for lang in quality_rules.COMMON_WORDS}
    for r in docs.orderBy("doc_id").collect():
        if r.doc_id in good:
            prose[r.lang] += r.text.split()
    # Made-up word lists: the prose of each language without its function words.
    lists = [(-1 - i, " ".join([w for w in words if w not in quality_rules.WORD_LIST][:400]), lang) for i, (lang, words) in enumerate(prose.items())]
    got = {r.doc_id: r for r in quality_rules.judge_quality(docs.union(spark.createDataFrame(lists, docs.schema))).collect()}
    assert not any(got[i].kept or got[i].base_failed for i, _, _ in lists)
    ordinary = [got[i].kept for i in good if not got[i].base_failed]
    assert sum(ordinary) > 0.98 * len(ordinary)


def test_vote_equals_sorting_all_examples():
    r = np.random.default_rng(8)
    examples = quality_neighbours.unit(r.standard_normal((60, 5)).astype(np.float32))[r.integers(0, 60, 200)]  # many are repeated
    labels, vectors = r.integers(0, 2, 200).astype(float), quality_neighbours.unit(r.standard_normal((40, 5)).astype(np.float32))
    vectors[3] = 0
    got = quality_neighbours.vote(vectors, examples, labels, 7)
    for v, found in zip(vectors, got):
        near = sorted(((float(np.dot(v.astype(float), e)), label) for e, label in zip(examples, labels)), reverse=True)
        voting = [(max(c, 1e-6), label) for c, label in near if c >= near[6][0] - 1e-6]
        assert found == pytest.approx(sum(c * label for c, label in voting) / sum(c for c, _ in voting) if v.any() else labels.mean(), abs=1e-5)
    order = r.permutation(200)
    assert quality_neighbours.vote(vectors, examples[order], labels[order], 7) == pytest.approx(got, abs=1e-6)
