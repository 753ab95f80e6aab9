"""Ranked search by words, with bit-sliced signatures that rule documents out.

Each document's terms set bits of a signature, a few for each term. The signatures of many
documents are stored by slices: one bitmap for each bit, one position for each document. The
documents that may hold a term are those set in all of the term's slices. That can
name too many, never too few, so the weights of a query's terms, summed over these bitmaps, bound
each document's score from above. Terms that occur several times set further bits, so that the
bound follows how often a term occurs. Documents are then scored exactly, highest bound first, until
no bound left reaches the lowest score kept: all others are provably excluded.

A term's weight falls with the number of documents that hold it; its part of a document's score
grows with its occurrences and shrinks with the document's length. All scores are whole
numbers, so they don't depend on the order of sums.

Terms are runs of digits, letters and characters beyond ASCII, lower-cased from A to Z. Null texts
have none. Queries are read in blocks of bounded size, each against all documents; a task keeps
the best rows of its own documents for each query, and those are ranked together.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtrail.session import reliable_checkpoint

TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
QUERIES = 2000  # ranked in one pass over the documents
SHARES = 64  # in which a query's rows are first ranked, so that none has those of all tasks
LIMIT = 10**6  # of what occurrences can add, reached by infinitely many
TOTALS = b""  # no term; its row holds figures of the whole corpus
MIXER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SignatureParams:
    bits: int = 16  # slices for each different term of the largest document of a group
    hashes: int = 3  # slices that a term sets
    levels: tuple[int, ...] = (1, 3)  # most occurrences that each level stands for; one more has no end
    first: int = 128  # documents scored exactly at a time


def terms(text: str | None) -> list[bytes]:
    return TERM.findall((text or "").encode("utf-8", "replace").lower())


def _gain(occurrences, damping):
    """What a term's occurrences add to a score, before its weight."""
    return (10**9 * occurrences) // (1000 * occurrences + 20 * damping)


@dataclass(frozen=True)
class Corpus:
    """How many documents have terms, how many terms they have, and which of them hold a term."""

    documents: int
    length: int
    holding: dict[bytes, int]

    def weight(self, term: bytes) -> int:
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * self.holding.get(term, 0) + 1)))

    def damping(self, size: int) -> int:
        """Grows with a document's length: 100 for one of average length."""
        return 50 + (50 * size * self.documents) // self.length


def corpus_statistics(docs: DataFrame, text: str, vocabulary: frozenset[bytes]) -> Corpus:
    """Counts over all documents, for the terms of a vocabulary of bounded size."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, length = Counter(), 0, 0
        for batch in batches:
            for value in batch.column(0):
                found = terms(value.as_py())
                documents += bool(found)
                length += len(found)
                holding.update(vocabulary.intersection(found))
        yield pa.record_batch({"term": pa.array([TOTALS, *holding], pa.binary()),
                               "documents": pa.array([documents, *holding.values()], pa.int64()),
                               "length": pa.array([length, *[0] * len(holding)], pa.int64())})

    rows = docs.select(text).mapInArrow(count, "term binary, documents long, length long")
    sums = rows.groupBy("term").agg(F.sum("documents"), F.sum("length")).collect()
    counts = {bytes(term): (documents, length) for term, documents, length in sums}
    documents, length = counts.pop(TOTALS, (0, 0))
    return Corpus(documents, length, {term: n for term, (n, _) in counts.items()})


def _positions(codes: np.ndarray, level: int, slices: int, params: SignatureParams) -> list[np.ndarray]:
    """The slices that terms set at a level of occurrences; ``slices`` is a power of two."""
    found = []
    for i in range(params.hashes):
        codes = (codes + np.uint64(level + 1)) * MIXER
        codes ^= codes >> np.uint64(32)
        found.append((codes & np.uint64(slices - 1)).astype(np.int64))
    return found


def _codes(words: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


class SignatureBlock:
    """A batch of documents: exact counts of their terms, and their signatures by slices."""

    def __init__(self, texts: list[list[bytes]], corpus: Corpus, params: SignatureParams):
        self.params = params
        self.numbers: dict[bytes, int] = {}
        numbers = self.numbers
        sizes = np.array([len(t) for t in texts], np.int64)
        found = np.fromiter((numbers.setdefault(w, len(numbers)) for t in texts for w in t), np.int64, int(sizes.sum()))
        self.pairs, self.counts = np.unique(
            np.repeat(np.arange(len(texts)), sizes) * max(len(numbers), 1) + found, return_counts=True)
        self.damping = np.array([corpus.damping(n) if n else 0 for n in sizes.tolist()], np.int64)
        owners, held = np.divmod(self.pairs, max(len(numbers), 1))
        codes = _codes(numbers)
        different = np.bincount(owners, minlength=len(texts))
        # Documents of like size share a width; long ones would fill the slices of short ones.
        widths = np.where(different > 0, 1 << np.ceil(np.log2(np.maximum(different, 1))).astype(np.int64), 0)
        self.groups: list[tuple[np.ndarray, int, np.ndarray]] = []
        for width in np.unique(widths[widths > 0]).tolist():
            members = np.flatnonzero(widths == width)
            column = np.full(len(texts), -1)
            column[members] = np.arange(len(members))
            slices = width * params.bits
            bits = np.zeros((slices, len(members)), bool)
            inside = np.flatnonzero(column[owners] >= 0)
            for level, least in enumerate((1, *[n + 1 for n in params.levels])):
                some = inside[self.counts[inside] >= least]
                for rows in _positions(codes[held[some]], level, slices, params):
                    bits[rows, column[owners[some]]] = True
            self.groups.append((members, slices, np.packbits(bits, axis=1)))

    def bounds(self, codes: np.ndarray, weights: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """For each query and document, a number that its score doesn't exceed. ``codes`` are hashes
        of all query terms, ``weights`` the places of each query's terms in them and their weights."""
        bounds = np.zeros((len(weights), len(self.damping)), np.int64)
        for members, slices, packed in self.groups:
            reached = np.zeros(len(members), np.int64)
            for level, most in enumerate((*self.params.levels, None)):
                gain = np.full(len(members), LIMIT) if most is None else _gain(most, self.damping[members])
                first, *others = _positions(codes, level, slices, self.params)
                holders = packed[first]
                for rows in others:
                    holders &= packed[rows]
                some = holders.any(axis=1)
                for query, (places, weight) in enumerate(weights):
                    seen = some[places]
                    if seen.any():
                        present = np.unpackbits(holders[places[seen]], axis=1, count=len(members))
                        bounds[query, members] += (weight[seen] @ present.astype(np.float64)).astype(np.int64) * (gain - reached)
                reached = gain
        return bounds

    def scores(self, documents: np.ndarray, words: list[bytes], weights: np.ndarray) -> np.ndarray:
        """Exact scores of some documents for the terms of a query."""
        known = [(self.numbers[w], weight) for w, weight in zip(words, weights.tolist(), strict=True) if w in self.numbers]
        if not known:
            return np.zeros(len(documents), np.int64)
        numbers, weight = (np.array(x, np.int64) for x in zip(*known, strict=True))
        wanted = documents[:, None] * len(self.numbers) + numbers
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        counts = np.where(self.pairs[at] == wanted, self.counts[at], 0)
        return (_gain(counts, self.damping[documents][:, None]) * weight).sum(axis=1)


def _best(batches: Iterable[pa.RecordBatch], queries: list[tuple], corpus: Corpus, best: int,
          params: SignatureParams) -> Iterator[pa.RecordBatch]:
    """(query, document, score) of the best documents of a task for each query."""
    vocabulary = sorted({word for _, words in queries for word in words if corpus.holding.get(word)})
    places = {word: i for i, word in enumerate(vocabulary)}
    codes = _codes(vocabulary)
    weight = np.array([corpus.weight(word) for word in vocabulary], np.int64)
    own = [np.array([places[w] for w in words if w in places], np.int64) for _, words in queries]
    weights = [(rows, weight[rows].astype(np.float64)) for rows in own]
    kept: list[list[tuple]] = [[] for _ in queries]  # (negative score, document), best first
    kind = None
    for batch in batches:
        kind = batch.column(0).type
        documents = batch.column(0).to_pylist()
        block = SignatureBlock([terms(x.as_py()) for x in batch.column(1)], corpus, params)
        for query, bounds in enumerate(block.bounds(codes, weights)):
            rows = own[query]
            words = [vocabulary[i] for i in rows.tolist()]
            least = -kept[query][-1][0] if len(kept[query]) == best else 1
            left = np.flatnonzero(bounds >= least)
            left = left[np.argsort(-bounds[left], kind="stable")]
            while len(left):
                some, left = left[:params.first], left[params.first:]
                scores = block.scores(some, words, weight[rows])
                fresh = [(-score, documents[i]) for i, score in zip(some.tolist(), scores.tolist(), strict=True) if score >= least]
                if fresh:
                    kept[query] = sorted(kept[query] + fresh)[:best]
                    least = -kept[query][-1][0] if len(kept[query]) == best else 1
                left = left[bounds[left] >= least]
    if kind is not None:
        found = [(query, document, -score) for query, rows in enumerate(kept) for score, document in rows]
        columns = zip(*found, strict=True) if found else ((), (), ())
        yield pa.record_batch([pa.array(values, type_) for values, type_ in zip(
            columns, (pa.int32(), kind, pa.int64()), strict=True)], ["query", "document", "score"])


def best_matches(docs: DataFrame, queries: DataFrame, key: str, item: str, text: str, best: int,
                 params: SignatureParams = SignatureParams()) -> DataFrame:
    """(item, rank, key, score): the ``best`` documents for each query, highest score first, equal
    scores by ascending key. Documents that hold no term of a query aren't listed for it.

    Query rows that share an id are one query with the terms of all. Queries without an id or a
    term have no rows. Documents without a key can't be listed but count in the statistics; those
    that share a key are listed one by one.
    """
    spark = docs.sparkSession
    asked = reliable_checkpoint(queries.where(F.col(item).isNotNull()).select(F.col(item).alias("_item"), F.col(text).alias("_text")))
    parts = -(-asked.count() // QUERIES) or 1
    ranked = []
    for part in range(parts):
        rows: dict = {}
        for row in asked.where(F.pmod(F.xxhash64("_item"), F.lit(parts)) == part).collect():
            rows.setdefault(row["_item"], set()).update(terms(row["_text"]))
        block = [(name, sorted(words)) for name, words in sorted(rows.items())]
        corpus = corpus_statistics(docs, text, frozenset(word for _, words in block for word in words))
        kind = docs.schema[key].dataType.simpleString()
        found = docs.where(F.col(key).isNotNull()).select(key, text).mapInArrow(
            lambda batches, b=block, c=corpus: _best(batches, b, c, best, params), f"query int, document {kind}, score long")
        names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(block)], _names(asked))
        ranked.append(found.join(F.broadcast(names), "query"))
    share = F.pmod(F.xxhash64("document"), F.lit(SHARES))
    order = [F.col("score").desc(), F.col("document")]
    rows = reduce(DataFrame.unionByName, ranked)
    first = rows.withColumn("_rank", F.row_number().over(Window.partitionBy("_item", share).orderBy(*order))).where(F.col("_rank") <= best)
    final = first.withColumn("rank", F.row_number().over(Window.partitionBy("_item").orderBy(*order))).where(F.col("rank") <= best)
    return final.select(F.col("_item").alias(item), "rank", F.col("document").alias(key), "score")


def _names(asked: DataFrame) -> str:
    return f"query int, _item {asked.schema['_item'].dataType.simpleString()}"
