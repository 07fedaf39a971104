"""Fingerprints and their groups against brute force, on texts and numbers made up here."""

import random
import re

import numpy as np
import xxhash

from graphloom.llm import near_fingerprints as nf


def fingerprint_by_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashed = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashed) > len(hashed))


def groups_by_force(prints, distance):
    """The smallest place that near pairs lead to from each of ``prints``."""
    label = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= distance:
                    label[i] = label[j] = min(label[i], label[j])
    return label


def test_groups_of_texts(spark):
    rng = random.Random(2)
    base = [f"Word{rng.randrange(500)}" for _ in range(400)]
    texts = [None, "", " \n", "one", "ONE", "two words", "É é\x0bx y z w", " ".join(base), "\t".join(base).lower()]
    texts += [" ".join(base[:k] + ["new"] + base[k + 1 :]) for k in range(0, 400, 40)] + ["long " * 30_000]
    rows = [(10 + k, text, 0) for k, text in enumerate(texts)] + [(None, texts[7], 0), (None, "alone here", 0), (12, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print int").repartition(3)
    prints = [fingerprint_by_force(text) for _, text, _ in rows]
    label = groups_by_force(prints, 2)
    least = {}
    for (key, *_), group in zip(rows, label):
        least[group] = min((k for k in (least.get(group), key) if k is not None), default=None)
    want = sorted((repr(key), p, repr(least[group])) for (key, *_), p, group in zip(rows, prints, label))
    found = nf.fingerprint_groups(docs).collect()
    assert sorted((repr(r["id"]), r["print"] % 2**64, repr(r["component_id"])) for r in found) == want
    assert nf.fingerprint_groups(docs.limit(0)).count() == 0


def test_chains_leave_no_near_pair_out():
    rng = random.Random(4)
    for bits in (list(range(64)), list(range(0, 64, 3)), [5, 9, 11]):
        for distance in (0, 1, 2, 3):
            ring = nf.chains(bits, nf.SEGMENTS, distance)
            for _ in range(300):
                differ = sum(1 << b for b in rng.sample(bits, min(distance, len(bits))))
                assert any(not differ & same and all((differ & m).bit_count() <= most for m, most in budgets) for same, budgets in ring)


def test_large_buckets_are_dealt_out_again(spark, monkeypatch):
    """Many fingerprints around a few centres, with buckets of at most 64."""
    monkeypatch.setattr(nf, "BUCKET", 64)
    rng = random.Random(6)
    centres = [rng.getrandbits(64) for _ in range(2)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for c in centres for _ in range(400)}
    prints = np.array(sorted(prints), dtype=np.uint64)
    links = nf.near_fingerprints(spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "print long")).collect()
    found = np.zeros((len(prints), len(prints)), dtype=bool)
    for link in links:
        i, j = np.searchsorted(prints, np.array(link, dtype=np.int64).view(np.uint64))
        found[i, j] = found[j, i] = True
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2
    assert found.any()

    def groups(joined):
        label = np.arange(len(prints))
        while True:
            lower = np.minimum(label, np.where(joined, label[None, :], len(prints)).min(axis=1))
            if (lower == label).all():
                return label.tolist()
            label = lower

    assert groups(found) == groups(near)
