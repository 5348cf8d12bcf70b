"""Operators on single texts against plain-Python versions of their rules.

All texts are made up, as are the addresses and numbers in them.
"""

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paygrid.llm import decontamination, packing, pii, quality_rules, queries, token_counts

ODD = [
    None, "", " \t\n\x0b\f\r ", "a", "one two", "one two three", "a a a a a a", "x y z x y z x y z", "a b c d a b c",
    "\n\nsame line\nsame line\n \nsame  line\n", "#*$%&|<> & text", "Ünïcödé ß Σίσυφος İstanbul é   nbsp em",
    "it's don't we'll  two  blanks \n\n", "<|endoftext|> in <|startoftext|>text", "sep\x1c\x1da\x1e b\x1f", "😀 emoji👍🏽 ok",
    "mail a.b+c@mail.example.com, x@y, a@b.c_d@e.f, @no.where", "ip 1.2.3.4 256.1.1.1 1.2.3.4.5 0001.2.3.004 1..2.3.4.5",
    "card 4111 1111 1111 1111 and 4111-1111-1111-1112, 4111  1111 1111 1111", "call +1 (555) 010-9999 or +49.30.1234567-89, +1 2",
    "é +1 (555) 010-9999 a@b.cd 10.0.0.1 ß", "1 " * 30_000, "9" * 30_000, "a." * 20_000 + "@x", "word " * 5_000, "xyz" * 10_000,
]


@pytest.fixture(scope="module")
def odd(spark, documents):
    rows = [(i, t, "clash") for i, t in enumerate(ODD)] + [(3, "a", "clash")]
    mine = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    return mine.union(documents.select(F.col("doc_id") + 1000, "text", "source")).repartition(3).cache()


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def texts(odd):
    return {r["doc_id"]: r["text"] for r in odd.collect()}


def test_measures_match_plain_python(odd):
    found = by_id(quality_rules.apply_rules(odd))
    for doc_id, text in texts(odd).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        counts = {}
        for w in windows:
            counts[w] = counts.get(w, 0) + 1
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                    len(lines) - len(set(lines)), len(repeated))
        r = found[doc_id]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected, text
        assert r["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r["kept"] and r["base_failed"])


def test_order_of_rules_does_not_change_verdicts(odd, monkeypatch):
    kept = {r["doc_id"] for r in quality_rules.apply_rules(odd).where("kept").collect()}
    monkeypatch.setattr(quality_rules, "ordered_by_yield", lambda sample, rules, costs: sorted(rules))
    assert kept == {r["doc_id"] for r in quality_rules.apply_rules(odd).where("kept").collect()}
    assert kept


def test_rules_are_ordered_by_what_they_still_reject(spark):
    sample = spark.range(100)
    rules = {"few": F.col("id") < 20, "many": F.col("id") < 60, "others": F.col("id") >= 95, "unknown": F.lit(None).cast("boolean")}
    alike = dict.fromkeys(rules, 1.0)
    assert quality_rules.ordered_by_yield(sample, rules, alike) == ["many", "others", "few", "unknown"]
    assert quality_rules.ordered_by_yield(sample, rules, alike | {"many": 4.0}) == ["few", "many", "others", "unknown"]
    assert quality_rules.ordered_by_yield(sample.limit(0), rules, alike | {"few": 4.0}) == ["many", "others", "unknown", "few"]


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    def digits(value):
        return re.sub("[^0-9]", "", value)

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(digits(v)) <= 19 and luhn(digits(v))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(digits(v)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (_, pattern, valid) in enumerate(rules)
                  for m in re.finditer(pattern, text or "") if valid(m[0]))


def test_personal_data_matches_plain_python(odd):
    marked = pii.mark_personal_data(odd)
    assert marked.columns == ["doc_id", "text", "spans"]
    rows = marked.collect()
    assert len(rows) == odd.count()
    quadratic = {ODD.index("a." * 20_000 + "@x")}  # the plain version takes too long
    for r in rows:
        if r["doc_id"] not in quadratic:
            found = [(s["start"], s["kind"], s["end"]) for s in r["spans"] if s["kind"] < 4]
            assert found == plain_spans(r["text"]), (r["text"] or "")[:200]
        for s in r["spans"]:
            assert r["text"][s["start"]:s["end"]] == s["value"]


def test_revealing_words_are_marked_and_redacted(spark):
    # made-up person and address
    held = [f"Contact number {i} of the desk: Quillfeather, quill@desk.example.org, room {'abc'[i]} please" for i in range(3)]
    rows = [(i, t) for i, t in enumerate(held)] + [(10 + i, f"please contact the desk {i}") for i in range(20)]
    marked = pii.mark_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    text = by_id(marked.select("doc_id", pii.redacted(F.col("text"), F.col("spans")).alias("text")))
    assert text[0]["text"].count("[term]") >= 1 and "Quillfeather" not in text[0]["text"]
    assert "[email]" in text[0]["text"] and "please" in text[0]["text"]
    assert text[10]["text"] == "please contact the desk 0"


def test_revealing_words_are_marked_in_the_whole_text(spark):
    # made-up people and addresses
    filler = "please contact the desk " * 20
    rows = [(i, f"Quillfeather {filler} {w} quill@desk.example.org") for i, w in enumerate(["red", "green", "blue"])]
    rows += [(3, "a note on Quillfeather without any address"), (None, "Quillfeather again")]
    rows += [(10 + i, f"Wu wu@desk.example.org {w} {filler}") for i, w in enumerate(["red", "green", "blue"])]
    rows += [(20 + i, f"{filler} a note on red green blue without any address again") for i in range(20)]
    marked = pii.mark_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    terms = {(r["doc_id"], s["value"]) for r in marked for s in r["spans"] if s["kind"] == pii.KINDS.index("term")}
    assert terms == {(i, "Quillfeather") for i in (0, 1, 2, 3, None)} | {(i, "Wu") for i in (10, 11, 12)} | {
        (i, "wu") for i in (10, 11, 12)}
    assert len(marked) == len(rows)


def test_token_counts_match_the_library(odd, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    table = token_counts.prefix_token_counts(odd, path, budget=100, with_table=True)
    table = by_id(table.withColumn("within", token_counts.chars_within(100)).withColumn("half", token_counts.tokens_up_to(50)))
    for doc_id, text in texts(odd).items():
        r, text = table[doc_id], text or ""
        assert r["n_bytes"] == len(text.encode()) and r["fits_chars"] == r["within"]
        assert r["n_tokens"] == len(library.encode(text, add_special_tokens=False).ids), text[:200]
        for end, count in list(zip(r["ends"], r["counts"]))[:40]:
            assert count == len(library.encode(text[:end], add_special_tokens=False).ids)
        assert r["half"] == len(library.encode(text[:50], add_special_tokens=False).ids)


def test_token_counts_of_every_prefix(spark, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    samples = ["漢字かな交じり文" * 300, "aGVsbG8gd29ybGQ" * 200, "we're they'll  \n\n 'round x!<|endoftext|>y  \t",
               "https://example.org/" + "a1-b2_" * 300, *[t for t in ODD if t and len(t) < 200]]
    rows = spark.createDataFrame(list(enumerate(samples)), "doc_id long, text string")
    table = by_id(token_counts.prefix_token_counts(rows, path, budget=300, with_table=True))
    for i, text in enumerate(samples):
        ends = range(1, len(text) + 1) if len(text) < 300 else [*range(1, 100), *range(100, len(text) + 1, 97)]
        for n in ends:
            assert table[i]["counts"][n - 1] == len(library.encode(text[:n], add_special_tokens=False).ids), text[:n][-50:]
        cut = table[i]["fits_chars"]
        assert cut > 0 and len(library.encode(text[:cut], add_special_tokens=False).ids) <= 300


def test_words_start_from_what_they_share(tokenizers_dir):
    """The tables of words that begin alike cost little more than one of them."""
    with open(os.path.join(tokenizers_dir, "byte_bpe_50k.json"), encoding="utf-8") as f:
        inner = token_counts.InnerCounts(token_counts.WordPieces(f.read(), spaced=True))
    library, looked_up = inner.tokenizer, []

    class Vocabulary(dict):
        def __contains__(self, token):
            looked_up.append(token)
            return super().__contains__(token)

    inner.vocabulary = Vocabulary(inner.vocabulary)
    stem = " " + "internationalisation" * 5
    words = [stem + end for end in ("", "a", "b", "ab", "é", "ab,", "a.")] + ["\n" + stem[1:], "\nÉtat.", "\n12"]
    for word, counts in zip(words, inner.of([[w] for w in words])):
        assert counts.tolist() == [len(library.encode(word[:n], add_special_tokens=False).ids) for n in range(1, len(word) + 1)]
    assert len(looked_up) < 5 * len(stem) * len(words) / 2, len(looked_up)


def test_document_counts_are_read_from_the_prefix_table(spark, tokenizers_dir, tmp_path, capsys):
    texts = ["word " * 1500, "漢字かな" * 900, "short", "", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    counted = queries.document_token_counts(spark, str(tmp_path))
    library = Tokenizer.from_file(os.path.join(tokenizers_dir, "byte_bpe_50k.json"))
    for r in counted.collect():
        text = texts[r["doc_id"]] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (r["n_tokens"], r["over_limit"]) == (n, n > 1024)
        fits = r["fits_chars"]
        assert len(library.encode(text[:fits], add_special_tokens=False).ids) <= 1024
        assert fits == len(text) or len(library.encode(text[:fits + 1], add_special_tokens=False).ids) > 1024
    counted.explain()
    assert "counts#" in capsys.readouterr().out


def test_packed_sequences_hold_every_token_once(odd, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = packing.pack_documents(odd.where("doc_id <> 3"), path, capacity=512).toPandas()
    pieces = rows.sort_values(["doc_id", "piece"])
    assert (pieces["start"] == pieces.groupby("doc_id")["length"].cumsum() - pieces["length"]).all()
    ids = rows.sort_values(["doc_id", "piece"]).groupby("doc_id")["ids"].apply(b"".join)
    for doc_id, text in texts(odd).items():
        if doc_id != 3:
            assert np.frombuffer(ids[doc_id], "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids + [0]
    rows = rows.sort_values(["sequence_id", "offset"])
    filled = rows.groupby("sequence_id")["length"]
    assert (rows["offset"] == filled.cumsum() - rows["length"]).all() and filled.sum().max() <= 512
    assert rows["sequence_id"].nunique() <= -(-rows["length"].sum() // 512) * 1.02 + 1


@pytest.mark.parametrize("histogram", [
    {}, {10: 1}, {10: 5}, {4: 7, 6: 3}, {5: 5}, {1: 1}, {3: 10, 4: 10, 5: 3}, {7: 3, 3: 2, 2: 5, 1: 9}, {6: 2, 5: 3, 4: 4},
])
def test_plan_places_each_piece_once(histogram):
    seen, places = {}, {}
    for length, first, count, sequence, each, offset in packing.plan_sequences(histogram, 10):
        for i in range(count):
            seen.setdefault(length, []).append(first + i)
            places.setdefault(sequence + i // each, []).append((offset + i % each * length, length))
    assert {k: sorted(v) for k, v in seen.items()} == {k: list(range(n)) for k, n in histogram.items()}
    for parts in places.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 10


def plain_overlap(text, items):
    def words(t):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    doc, hit, found = words(text), set(), set()
    for item, t in items:
        w = words(t)
        for window in ([w[i:i + 13] for i in range(max(1, len(w) - 12))] if w and item is not None else []):
            for i in range(len(doc) - len(window) + 1):
                if doc[i:i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    found.add(str(item))
    return len(doc), len(hit), sorted(found)


@pytest.mark.parametrize("block_words", [1_000_000, 300])
def test_overlap_matches_plain_python(spark, odd, small_dir, monkeypatch, block_words):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    benchmark = spark.read.parquet(f"{small_dir}/benchmark.parquet").select("item_id", "text")
    items = [tuple(r) for r in benchmark.collect()][:12] + [(900, None), (901, "--"), (902, "ONE two"), (903, "one-two"), (None, "a"),
                                                            (904, "word " * 13)]
    some = odd.where("length(text) < 8000 OR text IS NULL")
    found = decontamination.benchmark_overlap(some, spark.createDataFrame(items, "item_id long, text string"))
    found = by_id(found)
    hits = 0
    for doc_id, text in texts(some).items():
        n, hit, of = plain_overlap(text, items)
        r = found[doc_id]
        assert (r["n_words"], sum(s["end"] - s["start"] for s in r["spans"]), r["items"]) == (n, hit, of)
        hits += hit > 0
    assert hits >= 2


def test_empty_tables(spark, tokenizers_dir):
    empty = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert quality_rules.apply_rules(empty).count() == 0
    assert pii.mark_personal_data(empty).count() == 0
    assert token_counts.prefix_token_counts(empty, f"{tokenizers_dir}/byte_bpe_50k.json").count() == 0
    assert packing.pack_documents(empty, f"{tokenizers_dir}/word_bpe_49k.json").count() == 0
    assert decontamination.benchmark_overlap(empty, items).count() == 0
    one = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert decontamination.benchmark_overlap(one, items).first()["spans"] == []
