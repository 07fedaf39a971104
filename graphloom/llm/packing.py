"""Pack token sequences of fixed length as full as they can be.

Minimum bin slack: to fill a sequence, take the longest piece that is left and
find, among all lengths that are left, the combination that fills the rest best.
A bit set holds which sums can be reached, one shift per length. The
combination is then removed and the next sequence filled.

Only the lengths matter for this, and there are at most as many as a sequence
has tokens. The plan is therefore made from a table of lengths and their
counts, whatever the corpus, and each combination is used as often as the counts
allow. Pieces of one length are then numbered, in parts, and each finds its
place in the plan by its number.

Tokenizing is the larger part of the work. Most words repeat, so each worker
keeps the token ids of the words it has seen and puts texts together from them.
"""

from __future__ import annotations

import json
import math
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm import textbytes
from graphloom.llm.running import running_total
from graphloom.llm.store import saved

#: Pieces that one part of the numbering has on average.
PART = 5_000
#: Bytes of text that are tokenized at a time; each needs about a hundred bytes of memory.
CHUNK = 500_000

#: Capital ASCII letters in lower case, which changes no id of a lower-casing tokenizer.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = np.isin(np.arange(256), [*range(48, 58), *range(97, 123)])
#: Signs that end words; those of special tokens like <|end|> stay with the word.
_SIGN = np.isin(np.arange(256), [c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in "<|>"])


#: Parts of a lower-case ASCII word that are tokenized each for itself.
_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9\x09-\x0D\x20]+")
#: Ends a part. No text holds it, as all letters are lower case.
_END = "A"


def _fast_words(path: str):
    """A fast tokenizer for parts of lower-case ASCII words that each end in ``_END``.

    Ids are in order of the merges, which is all that it needs. Returned with it is
    whether each id ends a part.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        settings, byte = json.load(file), textbytes.byte_of_character()
    special = {token["content"] for token in settings["added_tokens"]}
    suffix, ranks = settings["model"]["end_of_word_suffix"], {}
    for token, k in settings["model"]["vocab"].items():
        if token not in special:
            whole = token.removesuffix(suffix)
            ranks[bytes(byte[c] for c in whole) + _END.encode() * (whole != token)] = k
    ends = np.zeros(max(ranks.values()) + 1, dtype=bool)
    ends[[k for token, k in ranks.items() if token.endswith(_END.encode())]] = True
    return tiktoken.Encoding("words", pat_str=f"[^{_END}]*{_END}", mergeable_ranks=ranks, special_tokens={}), ends


class WordTokenizer:
    """Token ids of whole texts, for lower-casing tokenizers that never join
    text across white space, nor letters and digits with other signs."""

    #: Words that are kept; beyond, the memory starts anew.
    MOST = 1_000_000

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.fast, self.ends = _fast_words(path)
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)
        self.words = np.zeros(0, dtype=np.int64)
        # Word 0 is the end of a text: the id 0 alone.
        self.starts, self.lengths, self.ids = np.zeros(1, dtype=np.int64), np.ones(1, dtype=np.int64), np.zeros(1, dtype=np.uint32)

    def _tokens(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each word has, and the ids of all."""
        # Words with special tokens or other letters take the slow way.
        plain = np.array([text.isascii() and "<|" not in text for text in texts])
        parts = [_PARTS.findall(text) for text, fast in zip(texts, plain.tolist()) if fast]
        fast = np.array(self.fast.encode_ordinary("".join(part + _END for word in parts for part in word)), dtype=np.uint32)
        slow = [e.ids for e in self.tokenizer.encode_batch([t for t, fast in zip(texts, plain.tolist()) if not fast], add_special_tokens=False)]
        # Ids up to the end of each word's last part.
        ends = np.concatenate([[0], np.flatnonzero(self.ends[fast]) + 1])
        lengths = np.zeros(len(texts), dtype=np.int64)
        lengths[plain] = np.diff(ends[np.cumsum([0, *map(len, parts)])])
        lengths[~plain] = [len(x) for x in slow]
        ids = np.zeros(lengths.sum(), dtype=np.uint32)
        from_fast = np.repeat(plain, lengths)
        ids[from_fast], ids[~from_fast] = fast, np.fromiter((i for x in slow for i in x), dtype=np.uint32)
        return lengths, ids

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        lengths, ids = self._tokens(texts)
        words = len(self.lengths) + np.arange(len(texts))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, ids])
        order = np.searchsorted(self.hashes, hashes)
        self.hashes, self.words = np.insert(self.hashes, order, hashes), np.insert(self.words, order, words)

    @staticmethod
    def _split(chunk: textbytes.Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words as white space parts them, the signs at their ends apart.

        Most words then meet the same word again, whatever follows it.
        """
        starts, ends, _ = chunk.words(textbytes.NOT_SPACE)
        sign = _SIGN[chunk.data]
        cut = np.flatnonzero(_LETTER[chunk.data[:-1]] & sign[1:]) + 1
        other = np.append(np.flatnonzero(~sign), len(sign))
        word = np.searchsorted(starts, cut, side="right") - 1
        # Only where nothing but signs follows, within the same word.
        cut = cut[(cut < ends[word]) & (other[np.searchsorted(other, cut)] >= ends[word])] if len(cut) else cut
        starts, ends = np.sort(np.concatenate([starts, cut])), np.sort(np.concatenate([ends, cut]))
        return starts, ends, np.searchsorted(starts, chunk.bounds)

    def encode(self, chunk: textbytes.Chunk) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of the chunk, each followed by id 0, and where each text's begin."""
        chunk = textbytes.Chunk(chunk.first_row, _LOWER[chunk.data], chunk.bounds)
        starts, ends, firsts = self._split(chunk)
        hashes, first, inverse = np.unique(chunk.hashes(starts, ends), return_index=True, return_inverse=True)
        if len(self.words) + len(hashes) > self.MOST:
            self._forget()
        at = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), dtype=bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != hashes[inside]
        if new.any():
            data = chunk.data.tobytes()
            self._learn(hashes[new], [data[starts[k] : ends[k]].decode("utf-8", "replace") for k in first[new]])
        words = self.words[np.searchsorted(self.hashes, hashes)][inverse]
        words = np.insert(words, firsts[1:], 0)
        lengths = self.lengths[words]
        begins = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(self.starts[words] - begins[:-1], lengths) + np.arange(begins[-1])]
        return ids, begins[firsts + np.arange(len(firsts))]


def text_chunks(column: pa.Array) -> Iterator[textbytes.Chunk]:
    """The texts of a column, as many at a time as are tokenized together."""
    return textbytes.chunks(column, size=CHUNK)


_TOKENIZERS: dict[str, WordTokenizer] = {}


def token_pieces(docs: DataFrame, tokenizer: str, length: int, id_col: str, text_col: str, keep_ids: bool) -> DataFrame:
    """Return ``id, piece, start, length, ids_crc32`` and, if asked for, ``ids``.

    A text is its token ids and then id 0; a null text is the id 0 alone. Only a
    text longer than ``length`` is cut, into pieces of that length and a rest.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"

    def cut(batches):
        if tokenizer not in _TOKENIZERS:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            _TOKENIZERS[tokenizer] = WordTokenizer(tokenizer)
        for batch in batches:
            for chunk in text_chunks(batch.column(1)):
                ids, begins = _TOKENIZERS[tokenizer].encode(chunk)
                sizes = np.diff(begins)
                pieces = -(-sizes // length)
                text = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * length
                size = np.minimum(sizes[text] - start, length)
                low = begins[text] + start
                crc = [zlib.crc32(ids[a : a + n]) for a, n in zip(low.tolist(), size.tolist())]
                columns = [batch.column(0).take(pa.array(text + chunk.first_row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(size), pa.array(crc, pa.int64())]
                names = ["id", "piece", "start", "length", "ids_crc32"]
                if keep_ids:
                    # Pieces follow each other in the ids without gaps.
                    offsets = np.concatenate([low, begins[-1:]]).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids.astype(np.int32))))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return texts.mapInArrow(cut, schema + ", ids array<int>" * keep_ids)


def fill(counts: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Plan sequences for ``counts`` pieces of each length.

    Returns combinations: how many sequences have it, and its lengths with the
    number of pieces of each. Every piece is in exactly one sequence.
    """
    left, plan = dict(counts), []
    lengths = sorted(left, reverse=True)
    full = (1 << (capacity + 1)) - 1
    while lengths:
        longest = lengths[0]
        room = capacity - longest
        # Sums of the shorter and equal lengths that fit, after each length.
        reach, steps = 1, []
        for size in lengths:
            spare = left[size] - (size == longest)
            if size > room or spare < 1:
                continue
            before, most, took = reach, min(spare, room // size), 1
            while most > 0:
                took = min(took, most)
                reach |= (reach << (took * size)) & full
                most -= took
                took *= 2
            steps.append((size, before))
            if reach >> room & 1:
                break
        rest = (reach & ((1 << (room + 1)) - 1)).bit_length() - 1
        use = {longest: 1}
        for size, before in reversed(steps):
            while not before >> rest & 1:
                use[size] = use.get(size, 0) + 1
                rest -= size
        times = min(left[size] // n for size, n in use.items())
        plan.append((times, list(use.items())))
        for size, n in use.items():
            left[size] -= times * n
        lengths = [size for size in lengths if left[size]]
    return plan


def pack(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_ids: bool = False,
) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset`` there.

    ``tokenizer`` is the path of a ``tokenizers`` file on every machine, or of
    the same file on the driver in local mode. A sequence holds at most
    ``capacity`` tokens, without gaps from offset 0 on. An empty table gives no
    rows; repeated rows are packed each for itself.
    """
    pieces = token_pieces(docs, tokenizer, capacity, id_col, text_col, keep_ids)
    pieces = saved(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    # At most ``capacity`` rows, whatever the corpus.
    counts = {row["length"]: row["n"] for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    starts, steps, firsts, offsets = [], [], [], []
    used, sequences = dict.fromkeys(counts, 0), 0
    for times, use in fill(counts, capacity):
        offset = 0
        for size, n in use:
            starts.append((size << 48) + used[size])
            steps.append(n)
            firsts.append(sequences)
            offsets.append(offset)
            used[size] += times * n
            offset += n * size
        sequences += times
    order = np.argsort(np.array(starts, dtype=np.int64))
    starts, steps, firsts, offsets = (np.array(x, dtype=np.int64)[order] for x in (starts, steps, firsts, offsets))

    parts = max(1, math.ceil(sum(counts.values()) / PART))
    numbered = pieces.drop("ids").select("*", F.lit(1).alias("one"), F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int").alias("part"))
    numbered = running_total(numbered, "length", "part", ["row"], "one", "number").drop("one", "part")

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        size, number = length.to_numpy(), number.to_numpy()
        at = np.searchsorted(starts, (size << 48) + number, side="right") - 1
        number = number - (starts[at] & ((1 << 48) - 1))
        sequence, offset = firsts[at] + number // steps[at], offsets[at] + number % steps[at] * size
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], names=["sequence_id", "offset"])

    placed = numbered.withColumn("place", place("length", "number"))
    placed = placed.select("row", "id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")
    if keep_ids:
        # The ids stay behind while pieces are numbered and travel once.
        placed = placed.join(pieces.select("row", "ids"), "row")
    return placed.drop("row")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack(docs, tokenizer_file()).withColumnRenamed("id", "doc_id")


def packed_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids, packed into sequences of 2048 tokens."""
    return pack(docs, tokenizer_file(), keep_ids=True).withColumnRenamed("id", "doc_id")
