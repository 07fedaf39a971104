"""The text operators against brute force, on small rows built here.

All texts, addresses and numbers below are made up for these tests.
"""

import collections
import hashlib
import itertools
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from graphloom.llm import (
    components,
    fingerprints,
    licenses,
    mixing,
    packing,
    personal_data,
    repeated_text,
    similarity_join,
    top_products,
    toxicity,
    url_filter,
)

SCHEMA = "doc_id long, text string, source string, path string, _id int"


def words(seed, n):
    rng = random.Random(seed)
    return [rng.choice("abcdefghij") + str(rng.randrange(400)) for _ in range(n)]


def corpus():
    """Copies, near copies, a shared passage, a very long text, nulls and empty texts."""
    long, base, passage = words(1, 20_000), words(2, 300), words(3, 120)
    near = [base[:k] + ["new"] + base[k + 1 :] for k in (0, 150, 299)]
    texts = [base, base, *near, long, words(4, 100) + passage, passage + words(5, 90), words(6, 3), words(6, 3), ["é"] * 500]
    rows = [(k, " ".join(t), "ab"[k % 2], "x", 7) for k, t in enumerate(texts)]
    rows += [(100, None, None, "x", 7), (101, "", "a", "x", 7), (102, " .\n", None, None, None)]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def without_repeats_by_force(texts, n):
    """For each text: its bytes, how many go, in how many runs, and the hash of the rest."""
    texts, seen = [(t or "").encode() for t in texts], collections.Counter()
    for b in texts:
        seen.update(b[k : k + n] for k in range(len(b) - n + 1))
    found = []
    for b in texts:
        gone = np.zeros(len(b), dtype=bool)
        for k in range(len(b) - n + 1):
            if seen[b[k : k + n]] > 1:
                gone[k : k + n] = True
        left = np.frombuffer(b, dtype=np.uint8)[~gone].tobytes()
        runs = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        found.append((len(b), int(gone.sum()), runs, hashlib.sha256(left).hexdigest()))
    return found


def test_repeated_passages(docs, empty, monkeypatch):
    keys, texts = zip(*(r[:2] for r in corpus()))
    want = dict(zip(keys, without_repeats_by_force(texts, 200)))
    for large in (repeated_text.LARGE, 1):
        monkeypatch.setattr(repeated_text, "LARGE", large)
        found = repeated_text.without_repeats(docs, length=200).drop("kept").collect()
        assert {r[0]: tuple(r[1:]) for r in found} == want
    assert repeated_text.without_repeats(empty).count() == 0


def test_repeated_passages_of_rows_that_share_an_id(spark):
    """Each text is judged by itself, also where ids repeat or are null."""
    passage, long = " ".join(words(1, 60)), " ".join(words(2, 900))
    texts = [long + passage, passage + " short", "x " + passage, long[:150], long[300:700], None, None]
    keys = [1, 1, None, None, 1, 1, None]
    found = repeated_text.without_repeats(spark.createDataFrame(list(zip(keys, texts)), "doc_id long, text string"), length=200)
    want = [(key, *rest) for key, rest in zip(keys, without_repeats_by_force(texts, 200))]
    assert sorted(map(repr, map(tuple, found.drop("kept").collect()))) == sorted(map(repr, want))


def test_copied_runs_are_compared_once(spark, monkeypatch):
    """However many texts share a passage, the text in its middle is looked at once."""
    passage = " ".join(words(1, 400))
    texts = [f"{' '.join(words(k, 20))} {passage} {' '.join(words(-k, 20))}" for k in range(2, 42)] + [passage[300:900]]
    tables, save = {}, repeated_text.saved
    monkeypatch.setattr(repeated_text, "saved", lambda df, name: tables.setdefault(name, save(df, name)))
    found = repeated_text.without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), length=200)
    assert [tuple(r[1:]) for r in found.drop("kept").orderBy("id").collect()] == without_repeats_by_force(texts, 200)
    compared = tables["wanted"].select(F.explode("runs.counts").alias("n")).agg(F.sum("n")).first()[0]
    assert compared < sum(map(len, texts)) / 4


def test_one_of_each_class(spark):
    base = " ".join(words(1, 300))
    rows = [(1, base, "a"), (1, base, "a"), (2, base + " end", "b"), (3, " ".join(words(2, 50)), "c"), (3, "another text", "d"), (None, "x", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    left = similarity_join.one_of_each_class(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(r["source"] for r in left.collect()) == ["a", "c", "d", "e"]


def test_similarity_join(docs, empty):
    sets = {}
    for key, text, *_ in corpus():
        w = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
        sets[key] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links = {
        key: sum(k != key and bool(s) and len(s & t) >= 0.8 * len(s | t) for k, t in sets.items()) for key, s in sets.items()
    }
    found = {r["id"]: r for r in similarity_join.near_duplicates(docs).collect()}
    assert {k: r["links"] for k, r in found.items()} == links
    assert {k for k, r in found.items() if r["class_id"] == 0} == {0, 1, 2, 3, 4}
    assert similarity_join.near_duplicates(empty).count() == 0


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "BLOCK", 7)
    base = words(9, 200)
    rows = [(k, " ".join(base[:k] + ["z"] + base[k + 1 :])) for k in range(40)]
    found = similarity_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), bucket=5).collect()
    assert {(r["class_id"], r["links"]) for r in found} == {(0, 39)}


def test_components(spark):
    rng = random.Random(0)
    edges = [(rng.randrange(80), rng.randrange(80)) for _ in range(50)] + [(200 + k, 201 + k) for k in range(30)] + [(None, 1), (5, 5)]
    label = {}
    for a, b in edges:
        if a is not None:
            label.setdefault(a, a), label.setdefault(b, b)
    for _ in range(100):
        for a, b in edges:
            if a is not None:
                label[a] = label[b] = min(label[a], label[b])
    found = components.connected_components(spark.createDataFrame(edges, "a int, b int")).collect()
    assert dict(map(tuple, found)) == label
    assert components.connected_components(spark.createDataFrame([], "a int, b int")).count() == 0


def test_personal_data(spark, empty):
    texts = [
        "a@b.c_d@e.f.g 1.2.3.4.5.6.7 +1 (425) 555-0000", "é 4111 1111-1111 1111, 000.1.2.3 999.1.1.1", None, "", "5" * 20_000,
        "key=<10.0.0.1> key=<10.0.0.2> key=<10.0.0.3> key=<10.0.0.4> key=<10.0.0.5> key=<zz99zz99zz> other zz11zz11zz",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["id"]: r for r in personal_data.personal_spans(docs).collect()}
    listed = {k: [tuple(s) for s in r["base"]] for k, r in found.items()}
    assert listed[0] == [("email", 0, 5), ("email", 5, 13), ("ip", 14, 21), ("phone", 28, 45)]
    assert listed[1] == [("ip", 23, 32), ("card", 2, 21)]
    assert not listed[2] and not listed[3] and not listed[4]
    extra = [texts[5][s["start"] : s["end"]] for s in found[5]["spans"] if s["kind"] == "id"]
    assert extra == ["zz99zz99zz"]
    clean = {r["doc_id"]: r["text"] for r in personal_data.redacted_documents(spark, docs, "").collect()}
    assert clean[0] == "[email][email] [ip].5.6.7 [phone]" and clean[2] is None and clean[4] == texts[4]
    assert personal_data.personal_spans(empty).count() == 0


def test_rows_without_an_id_of_their_own(spark):
    """Null and shared ids: each text is masked by its own spans and stays in the mix."""
    rows = [(None, "mail a@b.cd"), (None, "to c.c@d.ef now"), (7, "x"), (7, "ip 1.2.3.4"), (7, "ip 1.2.3.4"), (8, None)]
    docs = spark.createDataFrame([(*row, "s") for row in rows], "doc_id long, text string, source string")
    masked = personal_data.redacted_documents(spark, docs, "").select("doc_id", "text").collect()
    want = [(None, "mail [email]"), (None, "to [email] now"), (7, "x"), (7, "ip [ip]"), (7, "ip [ip]"), (8, None)]
    assert sorted(map(repr, map(tuple, masked))) == sorted(map(repr, want))
    mix, sizes = mixing.mix_sources(docs, [1.0])
    taken = {r["row"]: r["words"] for r in mix.groupBy("row").agg(F.sum("words").alias("words")).collect()}
    assert sum(taken.values()) == 15 and sizes.count() == 6
    assert all(taken.get(r["row"], 0) <= 2 * r["size"] for r in sizes.collect())
    kept = collections.Counter(tuple(r) for r in mixing.mixed_documents(spark, docs, "").select("doc_id", "text").collect())
    assert set(kept) == set(rows) and all(n <= 2 * rows.count(row) for row, n in kept.items())


def test_mixing(docs, empty):
    mix, sizes = mixing.mix_sources(docs, [5.0, 2.0, 1.0])
    taken = collections.Counter()
    for r in mix.collect():
        taken[r["id"]] += r["words"]
    targets = {}
    for r in sizes.collect():
        assert taken[r["id"]] <= 2 * r["size"]
        targets.setdefault(r["source_no"], [r["target"], 0])[1] += taken[r["id"]]
    assert all(abs(target - got) <= 1 for target, got in targets.values())
    assert mixing.target_words([100, 100, 10], [1, 1, 8], 1.5, 2) == [147.5, 147.5, 20]
    assert mixing.mix_sources(empty, [1.0])[0].count() == 0


def test_packing(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    extra = docs.sparkSession.createDataFrame([(200, "It's A.B, <|endoftext|>x!! Ünï… 'tis (ok).")], "doc_id long, text string")
    rows = {r[0]: r[1] for r in corpus()} | {200: extra.first()["text"]}
    found = packing.pack(docs.select("doc_id", "text").union(extra), path, capacity=512, keep_ids=True).collect()
    texts, sequences = collections.defaultdict(dict), collections.defaultdict(list)
    for r in found:
        assert zlib.crc32(np.array(r["ids"], dtype="<u4").tobytes()) == r["ids_crc32"] and len(r["ids"]) == r["length"]
        texts[r["id"]][r["start"]] = r["ids"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for key, text in rows.items():
        whole = [i for start in sorted(texts[key]) for i in texts[key][start]]
        assert whole == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 512
    assert len(sequences) <= sum(r["length"] for r in found) / 512 + 2
    assert packing.pack(empty, path).count() == 0


def test_fingerprints(docs, empty):
    lexicon = fingerprints.fit_lexicon(docs, most=0.9)
    found = {r[0]: r[1] for r in docs.select("doc_id", fingerprints.fingerprint(F.col("text"), lexicon)).collect()}
    assert found[0] == found[1] and found[8] == found[9] and found[100] == found[101] == found[102]
    spark = docs.sparkSession
    pairs = spark.createDataFrame([(found[0], found[k]) for k in (1, 3, 6)], "a string, b string")
    same, near, far = [r[0] for r in pairs.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()]
    assert same == 1 and near > 0.5 > 0.2 > far
    assert not fingerprints.fit_lexicon(empty).any()


def test_fingerprints_of_texts_with_many_copies(spark):
    """Words of a text that many documents repeat are not in the lexicon, and still show likeness."""
    common, other = words(1, 300), words(2, 300)
    near = [common[:k] + [f"rare{k}"] + common[k + 1 :] for k in (10, 20)]
    half = common[:150] + other[:150]
    rest = [words(100 + k // 2, 100) for k in range(60)]
    rest = [[f"{w}x{k // 2}" for w in text] for k, text in enumerate(rest)]
    texts = [common] * 40 + near * 2 + [other] * 2 + rest
    docs = spark.createDataFrame([(" ".join(t),) for t in texts], "text string")
    lexicon = fingerprints.fit_lexicon(docs, most=0.05)
    pairs = [(common, half), (near[0], near[1]), (common, near[0]), (common, rest[0])]
    table = spark.createDataFrame([(k, " ".join(a), " ".join(b)) for k, (a, b) in enumerate(pairs)], "k int, a string, b string")
    prints = table.select("k", *[fingerprints.fingerprint(F.col(c), lexicon).alias(c) for c in "ab"])
    edited, rarer, copy, far = [r[0] for r in prints.orderBy("k").select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()]
    assert edited > 0.15 and rarer > 0.7 and copy > 0.7 and far < 0.1


def test_toxicity_on_held_out_texts(spark, empty):
    rng = random.Random(5)
    rows = []
    for k in range(600):
        text, bad = words(1000 + k, 60), k % 4 == 0
        if bad:
            text[rng.randrange(60)] = rng.choice(["grumble", "grumbled", "snarl"])
        rows.append((k, " ".join(text), int(bad), int(k % 3 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, other int")
    chain = toxicity.fit_chain(table.select("doc_id", "text"), table.where("doc_id < 400").select("doc_id", "toxic", "other"), ["other", "toxic"])
    scored = table.where("doc_id >= 400").select("toxic", chain.probabilities(F.col("text"))[1].alias("p")).collect()
    assert np.mean([(r["p"] >= 0.5) == bool(r["toxic"]) for r in scored]) > 0.98
    nothing = toxicity.fit_chain(empty, empty.select("doc_id", F.lit(1).alias("toxic")), ["toxic"])
    assert [r[0] for r in table.limit(2).select(nothing.probabilities(F.lit(None).cast("string"))).collect()] == [[0.5], [0.5]]


def test_toxicity_without_usable_labels(spark, tmp_path):
    """Nothing to learn from is an error, not a reason to take every document for toxic."""
    schema = "doc_id long, quality int, toxic int"
    docs = spark.createDataFrame([(1, "some text"), (2, "another")], "doc_id long, text string")
    for name, rows in {"none": [], "unknown": [(9, 1, 0)], "partial": [(1, None, 0), (2, 1, None)], "toxic": [(1, 1, 1)]}.items():
        folder = str(tmp_path / name)
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/labels.parquet")
        docs.write.parquet(f"{folder}/documents.parquet")
        with pytest.raises(ValueError, match="quality and toxic"):
            toxicity.without_toxic(spark, docs, folder)
        with pytest.raises(ValueError, match="quality and toxic"):
            toxicity.toxic_documents(spark, folder)
        assert toxicity.without_toxic(spark, docs.limit(0), folder).count() == 0


def test_top_products(spark):
    rng = np.random.default_rng(3)
    rows = [(k, [float(x) for x in rng.integers(-3, 4, 20)], 1) for k in range(300)]
    rows += [(300, None, 1), (301, [float("nan")], 1), (302, [None, 1.0], 1), (303, [], 1), (304, [2.0], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int")
    found = top_products.top_products(vectors, F.col("vec_id") % 100 == 0, k=7, scale=1).collect()
    matrix = {k: np.pad(v, (0, 20 - len(v))) for k, v, _ in rows[:300] + rows[304:]}
    want = set()
    for q in (0, 100, 200):
        scores = sorted((-int(v @ matrix[q]), k) for k, v in matrix.items() if k != q)[:7]
        want |= {(q, n + 1, k, -s) for n, (s, k) in enumerate(scores)}
    assert {tuple(r) for r in found} == want
    assert top_products.top_products(vectors.limit(0), F.lit(True)).count() == 0


def test_repeated_vectors_are_not_their_own_match(spark):
    rows = [(0, [1.0, 2.0]), (0, [1.0, 2.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0])]
    found = top_products.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, scale=1)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 2, 2), (0, 2, 1, 1)]


def test_columns_of_any_name(spark):
    """Columns that the operators also use inside keep their values."""
    names = ["id", "slot", "size", "read_id", "repeat", "row"]
    docs = spark.createDataFrame([(1, "a b", "s", *names), (2, None, "s", *names)], ["doc_id", "text", "source", *names])
    mixed = mixing.mixed_documents(spark, docs, "")
    assert mixed.columns == docs.columns and {tuple(r)[3:] for r in mixed.collect()} == {tuple(names)}
    names = ["allow", "_url", "component", "best"]
    urls = spark.createDataFrame([("http://a.net/", *names)], ["url", *names])
    rules = spark.createDataFrame([("net", "/", "block")], "host string, path string, verdict string")
    judged = url_filter.url_verdicts(urls, rules, spark.createDataFrame([], "source string, target string")).first()
    assert tuple(judged) == ("http://a.net/", *names, "a.net", "/", "net/", "block")


def test_labels_without_a_document_do_not_fill_the_sample(spark):
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"))
    labels = spark.range(5000).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("toxic"))
    assert toxicity.fit_chain(docs, labels, ["toxic"], sample_rows=50).negatives == 25


def test_licences(spark, empty):
    texts = ["Under the MIT-License, or mit license; the commit license.", "Licensed under the Apache License, Version 2.0", None, "", "released the license under mit\nGNU general public"]
    found = {r["id"]: r for r in licenses.license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert tuple(found[0]["phrases"]) == (10, 2, 2, 5, ["mit"])
    assert found[1]["labels"] == ["apache", "apache-2.0"] and found[1]["score"] == 1
    assert found[4]["labels"] == ["mit"] and found[4]["phrases"]["n"] == 0
    assert tuple(found[2]["phrases"]) == (0, 0, None, None, []) and found[3]["score"] == 0
    assert licenses.license_notices(empty).count() == 0


def test_licence_notices_over_several_lines(spark):
    """Notices are found wherever they are wrapped and start, and not in words scattered over a long line."""
    bsd = "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that"
    mpl = "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy"
    filler = " ".join(words(1, 50))
    scattered = f"copyright {filler} all {filler} rights {filler} reserved"
    rows = [(k, " ".join([*words(k, k), text, *words(k, 70 - k)]), label) for k in range(0, 70, 3) for text, label in ((bsd, "bsd"), (mpl, "mpl-2.0"))]
    rows += [(100, bsd, "bsd"), (101, mpl, "mpl-2.0"), (102, scattered, None)]
    docs = spark.createDataFrame([(n, text) for n, (_, text, _) in enumerate(rows)], "doc_id long, text string")
    found = {r["id"]: r["labels"] for r in licenses.license_notices(docs).collect()}
    assert found == {n: [label] if label else [] for n, (_, _, label) in enumerate(rows)}


def test_containment_join_finds_every_block(spark):
    rng = random.Random(8)
    vocabulary = "abcdefghijklmn"
    templates = {" ".join(rng.sample(vocabulary, rng.randrange(3, 9))): f"t{k}" for k in range(8)}
    blocks = [(k, rng.sample(vocabulary, rng.randrange(1, 12))) for k in range(300)]
    found = licenses.matching_blocks(spark.createDataFrame(blocks, "id int, words array<string>"), templates, 0.7)
    want = {(k, label) for (k, b), (t, label) in itertools.product(blocks, templates.items()) if len(set(b) & set(t.split())) >= 0.7 * len(t.split())}
    assert sorted((r["id"], r["label"]) for r in found.collect()) == sorted(want)


def test_url_verdicts(spark):
    urls = ["http://A.example.net/en/x", "http://b.example.net", "http://bad.net/?q", "http://mirror.org/x", "http://copy.org/x", None, "net/", "http://free.org/y"]
    ties = [(urls[2], urls[3]), (urls[3], "http://hop.org"), ("http://hop.org", urls[4]), (urls[7], urls[0]), (urls[7], urls[2] + "2"), (None, urls[0])]
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow")], "host string, path string, verdict string")
    table = spark.createDataFrame([(k, u, "old") for k, u in enumerate(urls)], "page_id int, url string, host string")
    found = url_filter.url_verdicts(table, rules, spark.createDataFrame(ties, "source string, target string")).orderBy("page_id").collect()
    assert [(r["rule"], r["verdict"]) for r in found] == [
        ("example.net/en/", "allow"), (None, "allow"), ("net/", "block"), (None, "block"), (None, "block"), (None, "allow"), (None, "allow"), (None, "allow"),
    ]
    assert [(r["host"], r["path"]) for r in found][:3] == [("a.example.net", "/en/x"), ("b.example.net", ""), ("bad.net", "/")]


def test_url_verdicts_from_aliases_outside_the_table(spark):
    """A redirect to an address that was never fetched still brings that address's rule."""
    urls = ["http://a.org/1", "http://b.org/2", "http://c.org/3", "http://bad.net/4"]
    ties = [(urls[0], "http://bad.net/x"), ("http://hop.org/", urls[1]), ("http://hop.org/", "http://bad.net/y"), (urls[3], "http://good.com/z")]
    rules = spark.createDataFrame([("bad.net", "/x", "block"), ("bad.net", "/y", "block"), ("good.com", "/", "allow"), ("c.org", "/", "block")], "host string, path string, verdict string")
    table = spark.createDataFrame([(u,) for u in urls], "url string")
    found = url_filter.url_verdicts(table, rules, spark.createDataFrame(ties, "source string, target string")).collect()
    assert {r["url"]: (r["rule"], r["verdict"]) for r in found} == {
        urls[0]: (None, "block"), urls[1]: (None, "block"), urls[2]: ("c.org/", "block"), urls[3]: (None, "allow"),
    }


def test_memory_of_text_work_does_not_follow_the_batch():
    # Made-up texts of 4 MB in one batch.
    texts = pa.array([" ".join(f"w{(k * 7919 + i * 31) % 5021}" for i in range(350)) for k in range(2000)])
    assert texts.nbytes > 4_000_000
    lexicon = np.ones(1 << fingerprints.BITS, dtype=bool)
    tokenizer = packing.WordTokenizer(packing.tokenizer_file())
    for work in (lambda: fingerprints._fingerprints(texts, lexicon), lambda: [tokenizer.encode(chunk) and None for chunk in packing.text_chunks(texts)]):
        tracemalloc.start()
        work()
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 45_000_000


def test_memory_of_toxicity_scores_does_not_follow_the_batch():
    # Made-up texts of 16 MB in one batch.
    texts = pa.array([" ".join(f"word{(k * 7919 + i * 31) % 5021}" for i in range(250)) for k in range(8000)])
    assert texts.nbytes > 16_000_000
    weights = np.linspace(-1, 1, 1 << toxicity.BITS, dtype=np.float32)
    chain = toxicity.ToxicityChain(["a", "b"], [toxicity.LinearModel(weights, 0.1, np.zeros(k)) for k in range(2)])
    tracemalloc.start()
    scores = chain.predict(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 45_000_000
    assert np.allclose(scores[[0, -1]], chain.predict(pa.array([texts[0].as_py(), texts[-1].as_py()])))
