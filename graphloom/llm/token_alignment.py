"""How the tokens of two tokenizers match, over a whole corpus.

Both tokenizers cut the same bytes, and where tokens of both end at the same place
they are linked. How often two ids are linked in the corpus tells which id of one
tokenizer stands for which id of the other.

The corpus is read twice. The first pass counts links, the second aligns the texts
again and looks their counts up. Two linked tokens end together, so the bytes of the
longer one end in those of the shorter. All pairs of ids that can ever be linked
follow from the two vocabularies, some hundred thousand whatever the corpus. A minimal
perfect hash numbers them, and each task counts in one dense vector by these numbers.
Vectors are summed as a tree, a few at a time and in blocks, so no task gets them all.

Neither tokenizer joins text across a single space between words. Texts are therefore
cut there, and each worker keeps the aligned tokens of the stretches it has seen.
"""

from __future__ import annotations

import array
import functools
import hashlib
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm.groups import small_batches, sorted_groups
from graphloom.llm.packing import tokenizer_file
from graphloom.llm.perfect_hash import PerfectHash
from graphloom.llm.store import saved
from graphloom.llm.textbytes import byte_of_character

#: Numbers in one block of a count vector, and vectors that are summed at once.
BLOCK, FAN = 16_384, 64
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


#: How byte-level tokenizers split text before they merge bytes.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.cache
def _byte_level(path: str):
    """A byte-level tokenizer without its special tokens, and the bytes of each of its ids."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        settings, byte = json.load(file), byte_of_character()
    tokens = {k: token for token, k in settings["model"]["vocab"].items()}
    found = [bytes(byte[c] for c in tokens.get(k, "")) for k in range(max(tokens) + 1)]
    # Ids are in order of the merges, which is all that the other library needs; it is several times faster.
    special = {token["content"] for token in settings["added_tokens"]}
    ranks = {token: k for k, token in enumerate(found) if token and tokens[k] not in special}
    return tiktoken.Encoding("byte-level", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={}), found


@functools.cache
def _pieces(path: str):
    """A SentencePiece tokenizer and the bytes of each of its ids."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(k) for k in range(model.get_piece_size())]
    single = [model.is_byte(k) for k in range(len(pieces))]
    return model, [bytes([int(p[3:5], 16)]) if byte else p.replace("▁", " ").encode() for p, byte in zip(pieces, single)]


def possible_links(first: list[bytes], second: list[bytes]) -> np.ndarray:
    """``id << 32 | other id`` for all pairs of tokens of which one ends in the other."""

    def ends_in(tokens: list[bytes], others: list[bytes]) -> Iterator[tuple[int, int]]:
        ids: dict[bytes, list[int]] = {}
        for k, token in enumerate(others):
            ids.setdefault(token, []).append(k)
        return ((k, other) for k, token in enumerate(tokens) for at in range(len(token)) for other in ids.get(token[at:], ()))

    pairs = [a << 32 | b for a, b in ends_in(first, second)] + [a << 32 | b for b, a in ends_in(second, first)]
    return np.unique(np.array(pairs, dtype=np.uint64))


class Aligner:
    """Aligned tokens of texts, kept by stretches of text between single spaces.

    With ``spelled``, their groups are kept as text, too.
    """

    #: Stretches that are kept; beyond, the memory starts anew.
    MOST = 500_000

    def __init__(self, first: str, second: str, links: PerfectHash, spelled: bool):
        self.first, self.first_bytes = _byte_level(first)
        self.second, self.second_bytes = _pieces(second)
        self.links, self.spelled = links, spelled
        self._forget()

    def _forget(self) -> None:
        self.place: dict[str, int] = {}
        self.groups: list[str] = []
        #: For each stretch: its tokens of either kind, its links, and whether neither tokenizer alters it.
        self.sizes = array.array("q")
        #: The numbers of all links, one stretch after the other.
        self.numbers = array.array("q")

    def _learn(self, stretches: list[str]) -> None:
        """Align new stretches, all in one text."""
        text = " ".join(stretches)
        one, two = self.first.encode_ordinary(" " + text), self.second.encode(text)
        sides = [self.first_bytes[k] for k in one], [self.second_bytes[k] for k in two]
        sizes = np.array([len(s.encode()) + 1 for s in stretches])
        whole = (" " + text).encode()
        if b"".join(sides[0]) != whole or b"".join(sides[1]) != whole:
            # Some stretch is altered; halves find out which.
            if len(stretches) > 1:
                self._learn(stretches[: len(stretches) // 2])
                self._learn(stretches[len(stretches) // 2 :])
            else:
                self._keep(stretches, np.zeros((1, 4), dtype=np.int64), [""])
            return
        ids = np.array(one), np.array(two)
        ends = [np.cumsum(np.fromiter(map(len, side), dtype=np.int64, count=len(side))) for side in sides]
        common, *last = np.intersect1d(*ends, assume_unique=True, return_indices=True)
        self.numbers.extend(self.links.numbers(ids[0][last[0]] << 32 | ids[1][last[1]]).tolist())

        final = np.searchsorted(common, np.cumsum(sizes))
        figures = [np.diff(at[final] + 1, prepend=0) for at in last] + [np.diff(final + 1, prepend=0), np.ones(len(final), dtype=np.int64)]
        self._keep(stretches, np.stack(figures, axis=1), self._spell(ids, last, figures[0] + figures[1]) if self.spelled else [])

    def _keep(self, stretches: list[str], figures: np.ndarray, groups: list[str]) -> None:
        self.place.update(zip(stretches, range(len(self.place), len(self.place) + len(stretches))))
        self.sizes.extend(figures.ravel().tolist())
        self.groups += groups

    @staticmethod
    def _spell(ids: tuple[np.ndarray, np.ndarray], last: list[np.ndarray], tokens: np.ndarray) -> list[str]:
        """The groups of each stretch as text; ``last`` has each group's last token of either kind."""
        # Tokens in the order of their groups, those of the first kind first.
        group = np.concatenate([2 * np.searchsorted(at, np.arange(len(side))) + k for k, (at, side) in enumerate(zip(last, ids))])
        order = np.argsort(group, kind="stable")
        step = np.diff(group[order], append=-1)
        signs = np.select([step == 0, (step == 1) & (group[order] % 2 == 0)], [",", "|"], ";").tolist()
        spelled = [f"{k}{sign}" for k, sign in zip(np.concatenate(ids)[order].tolist(), signs)]
        ends = np.cumsum(tokens).tolist()
        return ["".join(spelled[begin:end])[:-1] for begin, end in zip([0, *ends], ends)]

    def align(self, texts: list[str | None]) -> list[np.ndarray]:
        """For each text the places of its stretches; none if it has no aligned tokens."""
        parts = [_BETWEEN_WORDS.split(text) if text else [] for text in texts]
        every = set().union(*parts)
        new = every.difference(self.place)
        if len(self.place) + len(new) > self.MOST:
            self._forget()
            new = every
        # White space at the ends of a text would run into the spaces that join stretches.
        inner = [stretch for stretch in new if len(stretch) == len(stretch.strip())]
        for k in range(0, len(inner), 1000):
            self._learn(inner[k : k + 1000])
        for stretch in new.difference(inner):
            self._learn([stretch])
        found = [np.fromiter(map(self.place.__getitem__, p), dtype=np.int64, count=len(p)) for p in parts]
        whole = np.array(self.sizes, dtype=np.int64).reshape(-1, 4)[:, 3] > 0
        return [places if whole[places].all() else places[:0] for places in found]

    def linked(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all links of the stretches at ``places``, and how many each has."""
        counts = np.array(self.sizes, dtype=np.int64).reshape(-1, 4)[:, 2]
        begins, counts = (np.cumsum(counts) - counts)[places], counts[places]
        at = np.arange(counts.sum()) + np.repeat(begins - np.cumsum(counts) + counts, counts)
        return np.array(self.numbers, dtype=np.int64)[at], counts


_ALIGNERS: dict[tuple[str, str, bool], Aligner] = {}


def _aligner(first: str, second: str, links: PerfectHash, spelled: bool) -> Aligner:
    """This worker's aligner, kept from one task to the next."""
    if (first, second, spelled) not in _ALIGNERS:
        _ALIGNERS.clear()
        _ALIGNERS[first, second, spelled] = Aligner(first, second, links, spelled)
    return _ALIGNERS[first, second, spelled]


def link_counts(texts: DataFrame, first: str, second: str, links: PerfectHash) -> np.ndarray:
    """How many links of the one column of ``texts`` join each pair of ids, by its number in ``links``."""

    def count(batches):
        aligner, total = _aligner(first, second, links, spelled=False), np.zeros(len(links), dtype=np.int64)
        for batch in small_batches(batches):
            places = np.concatenate(aligner.align(batch.column(0).to_pylist()))
            places, times = np.unique(places, return_counts=True)
            numbers, each = aligner.linked(places)
            # Sums of whole numbers below 2**53 are exact in a double.
            total += np.bincount(numbers, weights=np.repeat(times, each), minlength=len(links)).astype(np.int64)
        part = TaskContext.get().partitionId()
        blocks = [k for k in range(0, len(total), BLOCK) if total[k : k + BLOCK].any()]
        columns = [[part] * len(blocks), [k // BLOCK for k in blocks], [total[k : k + BLOCK].tobytes() for k in blocks]]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary()))], names=["part", "block", "counts"])

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(counts, dtype=np.int64) for counts in rows.column("counts").to_pylist())
        return rows.slice(0, 1).select(["part", "block"]).append_column("counts", pa.array([total.tobytes()], pa.binary()))

    schema, blocks = "part long, block long, counts binary", -(-len(links) // BLOCK)
    vectors = saved(texts.mapInArrow(count, schema), "link-counts")
    while vectors.agg(F.max("part")).first()[0]:
        part = F.floor(F.col("part") / FAN)
        fewer = vectors.select(part.alias("part"), "block", "counts", (part * blocks + F.col("block")).alias("key"))
        vectors = saved(sorted_groups(fewer, "key", add, schema), "link-counts")
    found = np.zeros(len(links), dtype=np.int64)
    # One vector is left, whose size the vocabularies set.
    for row in vectors.collect():
        found[row["block"] * BLOCK :][:BLOCK] = np.frombuffer(row["counts"], dtype=np.int64)
    return found


def aligned_tokens(docs: DataFrame, first: str, second: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer match in each text.

    ``first`` and ``second`` are the paths of their files on every machine. A text is
    encoded after one added space and without special tokens. Returns ``id`` and:

    * ``n_a``, ``n_b``: tokens of either kind;
    * ``n_groups``: stretches between the places where tokens of both kinds end;
    * ``n_links``: pairs of tokens that end together, and ``count_sum``, the sum over
      these of how many links in the corpus join the same two ids;
    * ``n_best``: links whose ids are joined as often as any with the same second id;
    * ``groups_sha256``: the hash of the groups as ``a1,a2|b1;a3|b2,b3``.

    A null or empty text, and one that either tokenizer alters, has no tokens: all
    figures are 0 and the hash is the empty string. Repeated rows each count. An empty
    table gives no rows.
    """
    links = PerfectHash(possible_links(_byte_level(first)[1], _pieces(second)[1]))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counts = link_counts(texts.select("text"), first, second, links)
    ids = (links.keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
    most = np.zeros(ids.max(initial=0) + 1, dtype=np.int64)
    np.maximum.at(most, ids, counts)
    best = counts == most[ids]

    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def look_up(batches):
        aligner = _aligner(first, second, links, spelled=True)
        for batch in small_batches(batches):
            found = aligner.align(batch.column(1).to_pylist())
            used, place = np.unique(np.concatenate(found), return_inverse=True)
            numbers, each = aligner.linked(used)
            owner = np.repeat(np.arange(len(used)), each)
            figures = np.zeros((len(used), 6), dtype=np.int64)
            figures[:, :3] = np.array(aligner.sizes, dtype=np.int64).reshape(-1, 4)[used, :3]
            figures[:, 3] = each
            np.add.at(figures[:, 4], owner, best[numbers])
            np.add.at(figures[:, 5], owner, counts[numbers])
            sums = np.zeros((len(found), 6), dtype=np.int64)
            np.add.at(sums, np.repeat(np.arange(len(found)), list(map(len, found))), figures[place])
            hashes = [hashlib.sha256(";".join(map(aligner.groups.__getitem__, f.tolist())).encode()).hexdigest() if len(f) else "" for f in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, sums.T), pa.array(hashes, pa.string())], names=["id", *names, "groups_sha256"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(look_up, f"id {kind}, {', '.join(f'{n} long' for n in names)}, groups_sha256 string")


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers match in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = aligned_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    return found.withColumnRenamed("id", "doc_id")
