"""Document fingerprints from words of middling rarity, on many random lexicons.

Words that most documents have say little about a text, and words that only one
has are often misspelt. The lexicon keeps those between, by their inverse
document frequency over the whole corpus. A text's distinct words from the
lexicon, in order, make one hash, which equal and slightly changed texts share.

One changed word changes that hash. The lexicon is therefore also dealt at random
into small parts, in four sizes from a 32nd to a 2048th, and 32 parts of each
size have a hash of their own. A change spoils only the parts that hold its
words, so the share of equal parts tells how alike two texts are. Of the four
sizes, the comparison uses the smallest parts that still hold words of these
texts, which suits short and long texts alike.

A text that many documents repeat has hardly any words in the lexicon, since all
its copies have them too. Every fingerprint therefore has the same parts over all
words as well. If either of two texts has few words in the lexicon, both are
compared by all their words.

Words are hashed into ``2**BITS`` places, so the lexicon has a fixed size
whatever the corpus.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.llm import textbytes

BITS = 20
#: Bytes of text whose words are hashed at a time; each needs about a hundred bytes of memory.
CHUNK = 500_000
#: The parts of each size are one 2**-n of the lexicon each.
_SIZES = (5, 7, 9, 11)
_PARTS = 32
#: Digits of the parts of all sizes.
_WIDTH = 2 * _PARTS * len(_SIZES)
#: A text has few words in the lexicon if they are fewer than this, or than this share of its words.
_FEW, _FEW_SHARE = 8, 0.25
_DIGITS = np.frombuffer(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz-_", dtype=np.uint8)


def _terms(column: pa.Array):
    """For each chunk of texts, its distinct (text, place of a word) pairs in order."""
    for chunk in textbytes.chunks(column, lower=True, size=CHUNK):
        starts, ends, firsts = chunk.words(textbytes.WORD)
        place = (chunk.hashes(starts, ends) >> np.uint64(64 - BITS)).astype(np.int64)
        text = np.repeat(np.arange(len(chunk), dtype=np.int64), np.diff(firsts))
        keys = np.unique(text << BITS | place)
        yield len(chunk), keys >> BITS, keys & ((1 << BITS) - 1)


def fit_lexicon(docs: DataFrame, text_col: str = "text", most: float = 0.02, least: int = 2) -> np.ndarray:
    """The places of words that at least ``least`` documents and at most a share of ``most`` have.

    This is the band of inverse document frequencies from ``log(1 / most)`` to
    ``log(documents / least)``. Returns one truth value for each place.
    """
    def count(batches):
        seen, texts = np.zeros(1 << BITS, dtype=np.int64), 0
        for batch in batches:
            for n, _, place in _terms(batch.column(0)):
                seen += np.bincount(place, minlength=1 << BITS)
                texts += n
        # Place -1 holds the number of texts.
        places = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(places, -1).astype(np.int32)), pa.array(np.append(seen[places], texts))], names=["place", "n"]
        )

    counts = docs.select(text_col).mapInArrow(count, "place int, n long").groupBy("place").agg(F.sum("n").alias("n"))
    table = counts.toArrow()
    places, n = table.column("place").to_numpy(), table.column("n").to_numpy()
    total = int(n[places < 0].sum())
    lexicon = np.zeros(1 << BITS, dtype=bool)
    lexicon[places[(places >= 0) & (n >= least) & (n <= max(least, math.floor(most * total)))]] = True
    return lexicon


def _part_digits(text: np.ndarray, hashed: np.ndarray, n: int) -> np.ndarray:
    """Two digits for each part of each size, from the hashed words of ``n`` texts."""
    digits = np.zeros((n, _WIDTH), dtype=np.uint8)
    for k, size in enumerate(_SIZES):
        part = (textbytes.mix(hashed ^ np.uint64(size)) >> np.uint64(64 - size)).astype(np.int64)
        used = part < _PARTS
        cell = text[used] * _PARTS + part[used]
        # Sums of 26-bit numbers are exact in a double, and words come once each.
        value = (hashed[used] & np.uint64((1 << 26) - 1)).astype(np.float64)
        sums = np.bincount(cell, weights=value, minlength=n * _PARTS)
        filled = np.bincount(cell, minlength=n * _PARTS) > 0
        short = np.where(filled, textbytes.mix(sums.astype(np.uint64)) % np.uint64(4095) + np.uint64(1), 0).astype(np.int64).reshape(n, _PARTS)
        at = 2 * _PARTS * k
        digits[:, at : at + 2 * _PARTS : 2], digits[:, at + 1 : at + 2 * _PARTS : 2] = short >> 6, short & 63
    return digits


def _fingerprints(column: pa.Array, lexicon: np.ndarray) -> pa.Array:
    out = []
    for n, text, place in _terms(column):
        inside = lexicon[place]
        hashed = textbytes.mix(place.astype(np.uint64) + np.uint64(1))
        known, every = np.bincount(text[inside], minlength=n), np.bincount(text, minlength=n)
        few = (known < _FEW) | (known < _FEW_SHARE * every)
        digits = np.zeros((n, 17 + 2 * _WIDTH), dtype=np.uint8)
        digits[:, 16] = few
        digits[:, 17 : 17 + _WIDTH] = _part_digits(text[inside], hashed[inside], n)
        digits[:, 17 + _WIDTH :] = _part_digits(text, hashed, n)
        # A text with few words of the lexicon is known by all its words.
        inside |= few[text]
        text, hashed = text[inside], hashed[inside]
        for k in range(2):
            value = (textbytes.mix(hashed + np.uint64(k + 1)) >> np.uint64(38)).astype(np.float64)
            mixed = textbytes.mix(np.bincount(text, weights=value, minlength=n).astype(np.uint64))
            for d in range(8):
                digits[:, 8 * k + d] = (mixed >> np.uint64(6 * d)) & np.uint64(63)
        width = digits.shape[1]
        offsets = np.arange(n + 1, dtype=np.int32) * width
        out.append(pa.StringArray.from_buffers(n, pa.py_buffer(offsets), pa.py_buffer(_DIGITS[digits].tobytes())))
    return pa.concat_arrays(out) if out else pa.array([], pa.string())


def fingerprint(text: Column, lexicon: np.ndarray) -> Column:
    """The fingerprint of each text.

    It has 16 digits for the whole, one that is 1 if the text has few words in the
    lexicon, and two for each part, first of the lexicon and then of all words.

    Equal texts have equal fingerprints, and so have texts that differ in case,
    punctuation, order or repeats of words. The first 16 digits also stay the same
    if only words outside the lexicon differ, unless the text has few others. A
    null text is fingerprinted like an empty one.
    """
    packed = np.packbits(lexicon)

    @F.arrow_udf("string")
    def of(texts: pa.Array) -> pa.Array:
        return _fingerprints(texts, np.unpackbits(packed).astype(bool))

    return of(text)


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1; equal ones are at 1."""
    return F.arrow_udf(_likeness, "double")(a, b)


def _likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    if not len(a):
        return pa.array([], pa.float64())
    left, right = (np.frombuffer("".join(x.to_pylist()).encode(), dtype=np.uint8).reshape(len(x), -1) for x in (a, b))
    # Both sides are judged by the same words: all of them if either has few in the lexicon.
    few = (left[:, 16] == _DIGITS[1]) | (right[:, 16] == _DIGITS[1])
    by_lexicon, by_all = (_equal_parts(left[:, at : at + _WIDTH], right[:, at : at + _WIDTH]) for at in (17, 17 + _WIDTH))
    same = (left == right).all(axis=1)
    return pa.array(np.where(same, 1.0, np.where(few, by_all, by_lexicon)))


def _equal_parts(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The share of equal parts, of the smallest size that still has enough filled ones."""
    shares, counts = [], []
    for k in range(len(_SIZES)):
        at = slice(2 * _PARTS * k, 2 * _PARTS * (k + 1))
        x, y = (np.ascontiguousarray(side[:, at]).view(np.uint16) for side in (left, right))
        empty = np.frombuffer(b"00", dtype=np.uint16)[0]
        some = (x != empty) | (y != empty)
        counts.append(some.sum(axis=1))
        shares.append(((x == y) & some).sum(axis=1) / np.maximum(counts[-1], 1))
    found = shares[0]
    for share, count in zip(shares[1:], counts[1:]):
        found = np.where(count >= _PARTS // 4, share, found)
    return found
