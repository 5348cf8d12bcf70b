"""Phrase mining, rearranged texts and source mixes against plain-Python
versions of their rules.  All texts are made up."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from paygrid.llm import fill_in_middle, mixing, phrases, queries
from paygrid.llm.membership import KeyFilter
from paygrid.sources.staging import stage

ODD = [None, "", "a", "\n", "a\n", "\n\n\nab", " \t ", "x<P>y\nz", "ü😀\nß\n\nz", "<\n<P\n>S>\n<", "a\x0bb\x1cc d e\n" * 40,
       "".join("x" * (i * i % 211) + "\n" for i in range(3000)), "word " * 40_000 + "\nend"]


@pytest.fixture(scope="module")
def docs(spark, documents):
    rows = [(10_000 + i, text, None if i % 2 else "new", None if i % 3 else "en", i) for i, text in enumerate(ODD)]
    odd = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n long")
    return odd.union(documents.select("doc_id", "text", "source", "lang", F.lit(0).cast("long"))).repartition(3).cache()


def plain_collocations(rows, longest, least, percent, top):
    found, total = Counter(), Counter()
    for text, lang in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                found.update((lang or "und", tuple(words[i:i + k])) for i in range(len(words) - k + 1))
    frequent = {key: a for key, a in found.items() if a >= least}
    inside = Counter()
    for (lang, words), a in frequent.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                inside[lang, words[i:i + k]] = max(inside[lang, words[i:i + k]], a)
    ranked = defaultdict(list)
    for (lang, words), a in frequent.items():
        if len(words) > 1 and 100 * inside[lang, words] < percent * a:
            cuts = [(found[lang, words[:k]], found[lang, words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
            ranked[lang].append((-score, -a, " ".join(words).encode(), left, right))
    return {(lang, i + 1, phrase.decode(), -a, left, right, total[lang], -score)
            for lang, best in ranked.items() for i, (score, a, phrase, left, right) in enumerate(sorted(best)[:top])}


@pytest.mark.parametrize("block_bytes, least, top", [(4 << 20, 30, 2000), (500, 5, 20)])
def test_collocations_match_plain_python(docs, monkeypatch, block_bytes, least, top):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", block_bytes)
    found = {tuple(r) for r in phrases.collocations(docs, least=least, top=top).collect()}
    assert found == plain_collocations([(r["text"], r["lang"]) for r in docs.collect()], 4, least, 80, top)
    assert len(found) > 20


def test_phrases_are_counted_by_short_keys(spark, monkeypatch):
    """The first counts, of which there are most, travel by 32 bits of their hash."""
    keys, make = [], phrases.KeyFilter.of
    monkeypatch.setattr(phrases.KeyFilter, "of", lambda found: keys.extend(r["key"] for r in found.collect()) or make(found))
    docs = spark.createDataFrame([(" ".join(f"w{i}" for i in range(200)), "en")] * 2, "text string, lang string")
    relation = phrases.word_occurrences(docs)
    passed = phrases.frequent_keys(relation, 2)
    assert len(keys) == 200 and 0 <= min(keys) and max(keys) < 1 << 32
    assert passed.has(phrases._keys("en", [f"w{i}" for i in range(200)])).all()


def test_collocation_scores_are_exact_for_huge_counts(spark):
    a = 9 * 10**17  # times 2,000,000 passes 64 bits
    rows = [("en", "x", a + 7, 1), ("en", "y", a + 1, 1), ("en", "x y", a, 2)]
    row = phrases.scored(spark.createDataFrame(rows, "lang string, phrase string, n long, words int")).first()
    assert row["score"] == 2_000_000 * a // (2 * a + 8)


def test_filter_passes_all_its_keys_and_few_others(spark):
    keys = KeyFilter.of(spark.range(20_000).select(F.xxhash64("id").alias("key")))
    import numpy as np
    hashes = np.array([r[0] for r in spark.range(60_000).select(F.xxhash64("id")).collect()], np.int64).view(np.uint64)
    passed = keys.has(hashes)
    assert passed[:20_000].all() and passed[20_000:].mean() < 0.05


def test_rearranged_documents_match_plain_python(docs):
    cut = fill_in_middle.fill_in_middle(docs, seed=7)
    found = {r["doc_id"]: r for r in cut.withColumn("text", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()}
    forms = Counter()
    for row in docs.collect():
        text = row["text"] or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        digest = hashlib.sha256(f"7:{row['doc_id']}".encode()).hexdigest()
        h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
        one, two = sorted(x % (len(lines) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(part) for part in (lines[:one], lines[one:two], lines[two:]))
        form = "spm" if h[3] % 100 < 50 else "psm"
        if not text or any(marker in text for marker in ("<P>", "<S>", "<M>")):
            form = "plain"
        output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        lengths = (None, None) if form == "plain" else (len(prefix), len(middle))
        r = found[row["doc_id"]]
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"]) == (len(lines), form, *lengths)
        assert (r["output"], r["text"]) == (output, text)
        forms[form] += 1
    assert len(forms) == 3


def test_line_index_is_small_and_exact(docs):
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    indexed = docs.select("doc_id", fill_in_middle.line_index(F.col("text")).alias("index"))
    ends = F.transform(F.sequence(F.lit(0).cast("long"), F.col("index.lines")),
                       lambda n: fill_in_middle.line_end(F.col("index"), n))
    for r in indexed.select("doc_id", "index", ends.alias("ends")).collect():
        text = texts[r["doc_id"]]
        expected = [0]
        for line in re.findall(r"[^\n]*\n|[^\n]+", text):
            expected.append(expected[-1] + len(line))
        assert r["ends"] == expected
        assert len(r["index"]["first"]) <= (len(expected) + 1) / 2
    even = "a line of some words\n" * 10_000
    assert len(fill_in_middle.fit_segments(fill_in_middle.line_ends(even))[0]) == 1


def test_share_and_form_follow_the_parameters(docs):
    none = fill_in_middle.fill_in_middle(docs, percent=0)
    assert {r["form"] for r in none.select("form").distinct().collect()} == {"plain"}
    psm = fill_in_middle.fill_in_middle(docs, suffix_first_percent=0)
    assert {r["form"] for r in psm.select("form").distinct().collect()} == {"plain", "psm"}


@pytest.mark.parametrize("n", [1, 2, 3, 5, 101, 1000, 4999])
def test_shuffled_is_a_permutation(spark, n):
    places = spark.range(n).select(*[mixing.shuffled(F.col("id"), F.lit(n).cast("long"), F.lit(key)) for key in (1, 2)]).collect()
    assert all(sorted(r[i] for r in places) == list(range(n)) for i in (0, 1))
    assert n < 100 or sum(r[0] == r[1] for r in places) < 20


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    """Repeats sharing the excess until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    fixed = {}
    while True:
        free = [s for s in names if s not in fixed]
        left = sum(sizes.values()) - sum(fixed.values())
        targets = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s: most * sizes[s] for s in free if targets[s] > most * sizes[s]}
        if not over:
            return fixed | targets
        fixed |= over


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 10}, {"a": 1, "b": 100, "c": 3, None: 50}, {"a": 0, "b": 7}, {"a": 0}, {"B": 1, "a": 1, "é": 1000, "z": 2, "": 9}])
def test_targets_match_repeated_sharing(spark, sizes):
    found = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
    assert {r["source"]: pytest.approx(r["target"]) for r in found} == plain_targets(sizes)


def test_mix_takes_every_source_to_its_target(docs):
    streams = stage(mixing.document_streams(docs), "streams")
    mixed = mixing.mix(streams, block=16, slots_per_shard=1000)
    slots = mixed.groupBy("shard", "slot", "stream").agg(F.sum("words").alias("words")).collect()
    assert len({(r["shard"], r["slot"]) for r in slots}) == len(slots)
    assert max(r["slot"] for r in slots) < 1000 and max(r["words"] for r in slots) == 16
    assert {(r["shard"], r["slot"]) for r in slots} == {divmod(i, 1000) for i in range(len(slots))}
    # Shards are random, but each has about its share of a large source.
    large = max({r["stream"] for r in slots}, key=lambda s: sum(r["stream"] == s for r in slots))
    shares = Counter(r["shard"] for r in slots if r["stream"] == large)
    full = [shares[i] for i in range(max(r["shard"] for r in slots))]
    assert len(set(full)) > 1 and max(full) < 1.3 * min(full)


def test_source_mix_query(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.source_mix(spark, str(tmp_path)).collect()
    again = docs.repartition(5).drop("lang", "n")
    again.write.parquet(f"{tmp_path}/again/documents.parquet")
    assert sorted(map(str, rows)) == sorted(map(str, queries.source_mix(spark, f"{tmp_path}/again").collect()))
    texts = {r["doc_id"]: r for r in docs.collect()}
    sizes = Counter()
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]]["text"] or ""))
        assert 0 <= r["taken"] <= 3 * r["size"]
        sizes[texts[r["doc_id"]]["source"]] += r["size"]
    assert len(rows) == len(texts)
    targets, taken = plain_targets(sizes), Counter()
    for r in rows:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(targets[r["source"]])
        taken[r["source"]] += r["taken"]
    assert all(abs(taken[s] - targets[s]) <= 64 for s in sizes)


def test_digests_of_rearranged_documents(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for r in queries.rearranged_documents(spark, str(tmp_path)).collect():
        assert r["restored_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()
        assert (r["output_sha256"] == r["restored_sha256"]) == (r["form"] == "plain")


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string, lang string")
    assert phrases.collocations(empty).count() == 0
    assert fill_in_middle.fill_in_middle(empty).count() == 0
    assert mixing.document_streams(empty).count() == 0
    assert mixing.mix(mixing.document_streams(empty)).count() == 0
