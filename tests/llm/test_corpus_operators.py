"""Operators that look at many documents at once.  All texts are made up."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from paygrid.llm import fixity, language, near_duplicates, quality_ranking, toxicity
from paygrid.llm.samples import labelled_sample, not_fold
from paygrid.operators.components import connected_components


def sets_of(texts, width):
    out = {}
    for doc_id, text in texts:
        words = (text or "").encode().lower().split()
        k = min(width, len(words))
        out[doc_id] = {tuple(words[i:i + k]) for i in range(len(words) - k + 1)} if words else set()
    return out


def brute_force(sets, percent=80):
    parent = {d: d for d in sets}

    def root(d):
        while parent[d] != d:
            d = parent[d]
        return d

    ids = sorted(d for d in sets if sets[d])
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            small, large = sorted((len(sets[a]), len(sets[b])))
            if 100 * small >= percent * large:
                common = len(sets[a] & sets[b])
                if 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                    x, y = sorted((root(a), root(b)))
                    parent[y] = x
    return {d: root(d) for d in sets}


def test_near_duplicates_match_brute_force(spark, documents):
    draw = random.Random(1)
    base = [draw.choice("abcdefghij") + str(draw.randrange(500)) for _ in range(120)]
    rows = [(5000, None), (5001, ""), (5002, " \n"), (5003, "one"), (5004, "ONE"), (5005, "one two"), (5006, "x y z w"), (5007, "X\ty z w")]
    for i in range(120):  # a large group of near copies, each changed in up to five places
        words = list(base)
        for _ in range(i % 6):
            words[draw.randrange(len(words))] = f"new{draw.randrange(10 ** 6)}"
        rows.append((6000 + i, " ".join(words)))
    rows += [(6000, " ".join(base)), (7000, "long " + " ".join(map(str, range(30_000))))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").union(documents.select("doc_id", "text"))
    docs = docs.withColumn("component_id", F.lit("clash"))
    found = near_duplicates.near_duplicates(docs, width=4).collect()
    assert len(found) == docs.count()
    sets = sets_of([(r["doc_id"], r["text"]) for r in docs.collect()], 4)
    expected = brute_force(sets)
    assert {r["doc_id"]: r["component_id"] for r in found} == expected
    assert all(r["n_shingles"] == len(sets[r["doc_id"]]) and r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_near_duplicates_of_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.near_duplicates(empty).count() == 0
    rows = spark.createDataFrame([(None, "a b"), (None, "a b"), (2, "a b")], "doc_id long, text string")
    found = near_duplicates.near_duplicates(rows).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in found) == [(0, 0, True), (0, 0, True), (2, 2, True)]


def test_blocks_of_a_large_bucket_meet(spark, monkeypatch):
    """Buckets cut into blocks of a few documents give the same classes."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    draw = random.Random(2)
    chain, rows = [str(i) for i in range(100)], []
    for i in range(40):  # each differs a little from the one before
        chain = chain[1:] + [f"w{draw.randrange(10 ** 6)}"]
        rows.append((i, " ".join(chain)))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=4).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == brute_force(sets_of(rows, 4))


def test_near_misses_of_a_large_group_are_not_paired(spark, monkeypatch):
    """Copies that narrowly miss the limit among themselves stay few pairs."""
    draw = random.Random(3)
    base, rows = [f"w{i}" for i in range(160)], []
    for i in range(150):
        words = list(base)
        for at in draw.sample(range(4, 156, 5), 3):
            words[at] = f"new{draw.randrange(10 ** 6)}"
        rows.append((i, " ".join(words)))
    compared, confirmed = [], near_duplicates._confirmed

    def counted(pairs, full, percent):
        compared.append(pairs.count())
        return confirmed(pairs, full, percent)

    monkeypatch.setattr(near_duplicates, "_confirmed", counted)
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=4).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == brute_force(sets_of(rows, 4))
    assert compared[1] < len(rows)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(3, 3), (5, 4), (4, 5)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    expected = {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 260)]} | {4: 4, 5: 4}
    assert len(found) == len(expected) and {r["node"]: r["component"] for r in found} == expected


def test_audit_finds_exactly_the_damage(spark, monkeypatch):
    pages = [(i, f"http://example.org/{i}", "x" * (i % 90) * 10) for i in range(500)] + [(None, None, None), (7, None, "twice")]
    ours = fixity.archive(spark.createDataFrame(pages, "page_id long, url string, html string"), per_file=200).cache()
    monkeypatch.setattr(fixity, "RANGES", (1 << 10, 1 << 13))
    assert fixity.audit(ours, ours.withColumn("hash", F.lit(1))).count() == 0
    at = [r["offset"] for r in ours.where("file = 'pages-0000000001.warc'").orderBy("offset").collect()]
    in_file = F.col("file") == "pages-0000000001.warc"
    theirs = ours.where(~(in_file & (F.col("offset") == at[5]))).withColumn("record", F.when(
        in_file & F.col("offset").isin(at[17], at[18]), F.lit(b"broken")).otherwise(F.col("record")))
    theirs = theirs.union(spark.createDataFrame([("new.warc", 0, b"?"), (None, 1, b"?")], "file string, offset long, record binary"))
    assert {tuple(r) for r in fixity.audit(ours, theirs).collect()} == {
        ("pages-0000000001.warc", at[5], "missing"), ("pages-0000000001.warc", at[17], "altered"),
        ("pages-0000000001.warc", at[18], "altered"), ("new.warc", 0, "extra")}
    assert fixity.audit(ours.limit(0), ours.limit(0)).count() == 0


def test_archive_offsets_follow_the_records(spark):
    pages = spark.createDataFrame([(1, "http://example.org", "é"), (2, None, None)], "page_id long, url string, html string")
    first, second = fixity.archive(pages).orderBy("offset").collect()
    assert second["offset"] == len(first["record"]) and b"Content-Length: 2\r\n\r\n\xc3\xa9\r\n\r\n" in first["record"]


@pytest.fixture(scope="module")
def labelled(spark, data_root):
    path = f"{data_root}/sf0.1"
    return spark.read.parquet(f"{path}/documents.parquet").join(spark.read.parquet(f"{path}/labels.parquet"), "doc_id", "left").cache()


def test_language_on_held_out_documents(spark, labelled):
    model = language.fit_language_model(labelled.where(not_fold(5, 0)))
    found = language.predict_language(labelled.where(~not_fold(5, 0)).where("lang IS NOT NULL"), model)
    right, n = found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 1000 and right > 0.98
    odd = spark.createDataFrame([(None,), ("",), ("12 !",), ("The and of the " * 9000,)], "text string").withColumn("score", F.lit("clash"))
    assert [(r["lang_pred"], r["score"] > 0) for r in language.predict_language(odd, model).collect()] == [("und", False)] * 3 + [("en", True)]
    assert language.fit_language_model(labelled.limit(0)) is None
    assert language.predict_language(odd, None).select("lang_pred").distinct().count() == 1


def test_toxicity_on_held_out_documents(spark, labelled):
    model = toxicity.fit_toxicity_model(labelled, labelled.where(not_fold(5, 0)))
    held = labelled.where(~not_fold(5, 0) & F.col("toxic").isNotNull()).select("doc_id", "text", "toxic")
    rows = toxicity.score_toxicity(held, model).join(held, "doc_id").toPandas()
    hit, toxic = rows["score"] >= 0.5, rows["toxic"] == 1
    assert (hit & toxic).sum() > 0.8 * toxic.sum() and (hit & ~toxic).sum() < 0.04 * (~toxic).sum()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 50_000), (4, "you id-iot"), (5, "what an idi0ot !"), (6, "you gardener")], "doc_id long, text string")
    score = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(odd, model).collect()}
    assert score[1] == score[2] == 0 and max(score[3], score[6]) < 0.5
    assert min(score[4], score[5]) > 3 * score[6]
    assert toxicity.fit_toxicity_model(labelled, labelled.where("toxic = 0")) is None
    assert toxicity.score_toxicity(odd, None).agg(F.max("score")).first()[0] == 0


def toxicity_of(model, text):
    words = toxicity.words_of(text)
    known = toxicity.WordScores(model.weights)
    known.learn(words)
    return 1 / (1 + np.exp(-(model.slope * max(known[w] for w in words) + model.shift)))


def made_up_texts():
    """Made-up texts and their labels: 60 of 360 contain an insult."""
    draw = random.Random(3)
    vocabulary = ["".join(draw.choices("abcdefghijklmnoprstuvw", k=draw.randint(3, 9))) for _ in range(300)]
    plain = [" ".join(draw.choices(vocabulary, k=12)) for _ in range(360)]
    return [f"{t} idiot" if i < 60 else t for i, t in enumerate(plain)], np.array([1] * 60 + [0] * 300)


def test_insults_spelled_out_are_found():
    model = toxicity.ToxicityModel(*made_up_texts())
    for insult in ["idiot", "i-d-i-o-t", "i*d*i*o*t", "i--d--i--o--t", "i d i o t", "you i d i o t."]:
        assert toxicity_of(model, insult) > 0.5, insult
    assert toxicity_of(model, "idaho") < 0.5 and toxicity_of(model, "a b c d e") < 0.5


def test_insults_that_clean_texts_quote_are_learned():
    texts, labels = made_up_texts()
    texts[100] += " idiot"
    texts[200] += " idiot"
    assert toxicity_of(toxicity.ToxicityModel(texts, labels), "what an idiot") > 0.5


def test_training_reads_texts_without_blanks_to_their_end():
    texts, labels = made_up_texts()
    joined = [t.replace(" ", "") for t in texts]
    model = toxicity.ToxicityModel(joined, labels)
    found = np.array([toxicity_of(model, t) for t in joined])
    assert found[:60].mean() > 2 * found[60:].mean()


def test_quality_on_held_out_documents(spark, labelled):
    model = quality_ranking.fit_quality_model(labelled, labelled.where(not_fold(4, 2)))
    held = labelled.where(~not_fold(4, 2) & F.col("quality").isNotNull()).select("doc_id", "text", "quality")
    rows = quality_ranking.rank_quality(held, model).join(held, "doc_id").toPandas()
    assert ((rows["score"] >= quality_ranking.CUT) == (rows["quality"] == 1)).mean() > 0.98
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 50_000), (3, "x")], "doc_id long, text string")
    assert quality_ranking.rank_quality(odd, model).where("score BETWEEN 0 AND 1").count() == 4
    assert quality_ranking.fit_quality_model(labelled, labelled.where("quality = 1")) is None


def test_the_quality_cut_covers_all_labelled_documents(labelled):
    # The model is fitted on a few documents, the cut on all of them.
    model = quality_ranking.fit_quality_model(labelled, labelled, per_label=30)
    known = labelled.where("quality IN (0, 1) AND text IS NOT NULL")
    ranked = quality_ranking.rank_quality(known, model)
    below = ranked.where(F.col("score") < quality_ranking.CUT).count()
    assert abs(below - known.where("quality = 0").count()) <= 1


def test_near_duplicates_refuse_similarities_they_would_miss(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    with pytest.raises(ValueError):
        near_duplicates.near_duplicates(docs, similarity=0.7)


def test_sample_is_bounded_and_repeatable(labelled):
    sample, counts = labelled_sample(labelled, labelled, "quality", 100)
    again, _ = labelled_sample(labelled, labelled.repartition(7), "quality", 100)
    assert counts[1] > 2000 and 120 < len(sample) < 280 and list(sample["doc_id"]) == list(again["doc_id"])


def test_fold_is_the_checksum_of_the_id(spark):
    rows = spark.range(50).select("id", not_fold(5, 0, "id").alias("train")).collect()
    assert all(r["train"] == (zlib.crc32(str(r["id"]).encode()) % 5 != 0) for r in rows)


def test_documents_without_or_with_a_shared_id_are_judged_by_their_text(spark, small_dir):
    item = max((r["text"] for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").collect()), key=len)
    one, two = ("a made-up text on " + " ".join(f"{w}{i}" for i in range(30)) for w in ("rivers", "hills"))
    rows = [(None, item), (1, item), (1, one), (None, two), (None, two), (5, two), (4, two)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")

    def left(stage):
        return sorted(((r["doc_id"], r["text"]) for r in stage(spark, docs, small_dir).collect()), key=str)

    assert left(corpus_pipeline.without_benchmarks) == sorted(rows[2:], key=str)
    assert left(corpus_pipeline.one_of_each) == sorted([(1, item), (1, one), (4, two)], key=str)


def test_texts_stay_where_they_lie_when_documents_are_dropped(spark, small_dir):
    """Made-up texts, in several partitions; every third one is a copy."""
    docs = spark.range(0, 90, 1, 3).select(F.col("id").alias("doc_id"), F.concat(
        F.lit("a made-up text on number "), F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))).alias("text"))
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        for stage, left in ((corpus_pipeline.one_of_each, 61), (corpus_pipeline.without_benchmarks, 90)):
            found = stage(spark, docs, small_dir)
            plan = found._jdf.queryExecution().executedPlan().toString()
            # Only ids meet their classes that way.
            assert plan.count("Exchange hashpartitioning(row") == (2 if stage is corpus_pipeline.one_of_each else 0)
            assert "numbered-documents" not in plan or stage is corpus_pipeline.one_of_each
            assert found.count() == left
    finally:
        spark.conf.set(key, before)


def test_a_repeated_id_is_sampled_once(spark):
    """Made-up rows: one doc_id holds three quarters of them."""
    docs = spark.range(200).select(F.greatest("id", F.lit(150)).alias("doc_id"), F.lit("some text").alias("text"),
                                   F.lit(1).alias("quality"))
    sample, counts = labelled_sample(docs, docs, "quality", 1000)
    assert list(sample["doc_id"]) == list(range(150, 200)) and counts == {1: 200}
