"""Token alignment against encoding whole texts one by one, on texts made up here."""

import collections
import hashlib
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from graphloom.llm import token_alignment
from graphloom.llm.perfect_hash import PerfectHash

FIRST, SECOND = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def texts():
    rng = random.Random(7)
    words = ["the", "Alignment", "naïve", "don't", "日本語", "12345", "x=1;", "ﬁ", "<s>", "<|endoftext|>", "–", "𝔘nicode"]
    found = [None, "", " ", "  two  spaces  ", "a\nb\tc \n d", "a▁b", "x\u00a0 y", "one", "one", "z" * 3000, "\x00 \x1c z"]
    found += [rng.choice([" ", "\n", "  "]).join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(80)]
    return found + [" ".join(rng.choices(words, k=20_000))]


def by_force(texts):
    a, b = Tokenizer.from_file(FIRST), SentencePieceProcessor(model_file=SECOND)
    a.encode_special_tokens, decoder = True, ByteLevel()

    def ends(pieces):
        return np.cumsum([len(p) for p in pieces]).tolist()

    aligned, counts = [], collections.Counter()
    for text in texts:
        one, two = a.encode(" " + (text or ""), add_special_tokens=False), b.encode(text or "")
        ids = one.ids
        # The byte-level tokenizer loses nothing; its offsets count characters, so lengths come from its characters.
        bytes_a = [bytes(len(token)) for token in one.tokens]
        bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(k) else p.replace("▁", " ").encode() for k, p in ((k, b.id_to_piece(k)) for k in two)]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(bytes_b) != whole or decoder.decode(one.tokens) != whole.decode():
            aligned.append(None)
            continue
        ends_a, ends_b = ends(bytes_a), ends(bytes_b)
        groups, links, i, j, places = [], [], 0, 0, {end: m for m, end in enumerate(ends_b)}
        for k, end in enumerate(ends_a):
            if end in places:
                m = places[end]
                groups.append(",".join(map(str, ids[i : k + 1])) + "|" + ",".join(map(str, two[j : m + 1])))
                links.append((ids[k], two[m]))
                i, j = k + 1, m + 1
        counts.update(links)
        aligned.append((len(ids), len(two), groups, links))
    most = collections.Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    for found in aligned:
        if found is None:
            yield (0, 0, 0, 0, 0, 0, "")
            continue
        n_a, n_b, groups, links = found
        best = sum(counts[link] == most[link[1]] for link in links)
        yield (n_a, n_b, len(groups), len(links), best, sum(counts[link] for link in links), hashlib.sha256(";".join(groups).encode()).hexdigest())


@pytest.mark.parametrize("most", [200_000, 10])
def test_alignment_equals_whole_texts(spark, monkeypatch, most):
    """With a small memory, it starts anew for every few texts."""
    monkeypatch.setattr(token_alignment.Aligner, "MOST", most)
    monkeypatch.setattr(token_alignment, "FAN", 2)
    rows = [(k, text, 1) for k, text in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a int").repartition(5)
    found = {r[0]: tuple(r[1:]) for r in token_alignment.aligned_tokens(docs, FIRST, SECOND).collect()}
    assert found == dict(enumerate(by_force([text for _, text, _ in rows])))
    assert token_alignment.aligned_tokens(docs.limit(0), FIRST, SECOND).count() == 0


def test_perfect_hash():
    rng = random.Random(1)
    keys = np.array([0, 1, 2**64 - 1, *{rng.getrandbits(62) for _ in range(5000)}], dtype=np.uint64)
    table = PerfectHash(np.concatenate([keys, keys[:9]]))
    assert sorted(table.numbers(keys).tolist()) == list(range(len(keys)))
    assert (table.keys[table.numbers(keys)] == keys).all()
    for wrong in (np.array([3], dtype=np.uint64), np.array([2**63 + 5], dtype=np.uint64)):
        with pytest.raises(KeyError):
            table.numbers(wrong)
    with pytest.raises(KeyError):
        PerfectHash(keys[:0]).numbers(keys)
