"""Benchmark passages in training documents, found by winnowing.

Every run of ``window`` consecutive words of a benchmark item counts as a passage. Both sides
hash their runs of ``gram`` words, and of every ``window - gram + 1`` neighbouring hashes only
the smallest is kept as a fingerprint. Two equal passages contain the same hashes, so they keep
the same one: no shared passage is missed, though only about a quarter of the hashes are joined.
Each joint fingerprint is then extended: the passages around it are compared word for word.

Items shorter than a window are passages as a whole. They have too few hashes for winnowing
and are looked up by their first word.

Benchmark fingerprints are joined in blocks of a fixed number of rows, each small enough to
broadcast, so that document text is never shuffled, however large a benchmark is. Everything
is DataFrame work: no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.llm.words import ascii_words
from adtrail.session import reliable_checkpoint

PLACE_BITS = 28  # of a fingerprint, for its place in the text
MARKER = -1  # a fingerprint that every document has
BLOCK = 50_000  # benchmark rows broadcast at a time


@dataclass(frozen=True)
class WinnowingParams:
    window: int = 13
    gram: int = 6


def _with_fingerprints(texts: DataFrame, params: WinnowingParams) -> DataFrame:
    """Adds ``_prints`` to rows with ``_words``: distinct fingerprints, a hash above, its place
    below. Of equal hashes in a window the first is kept. Texts shorter than a window have none.

    Runs of words are hashed, and windows searched, by doubling: two neighbouring runs make one
    of twice the length.
    """
    texts = texts.withColumn("_run1", F.when(F.size("_words") >= params.window,
                                             F.transform("_words", lambda word: F.xxhash64(word))))
    last = _double(texts, "_run", params.gram, lambda a, b: F.xxhash64(a, b))
    texts = last.withColumn("_low1", F.transform(
        F.slice(f"_run{params.gram}", F.lit(1), F.size("_words") - params.gram + 1),
        lambda code, i: F.shiftleft(F.shiftrightunsigned(code, PLACE_BITS), PLACE_BITS).bitwiseOR(i.cast("long"))))
    width = params.window - params.gram + 1
    texts = _double(texts, "_low", width, lambda a, b: F.least(a, b))
    found = F.array_distinct(F.slice(f"_low{width}", F.lit(1), F.size("_words") - params.window + 1))
    return texts.withColumn("_prints", found).drop(*[c for c in texts.columns if c.startswith(("_run", "_low"))])


def _double(texts: DataFrame, name: str, length: int, join: Callable[[Column, Column], Column]) -> DataFrame:
    """From column ``name``1, add columns of longer and longer runs up to ``name`` + ``length``."""
    reached = 1
    while reached < length:
        step = min(reached, 1 << (length - reached).bit_length() - 1)
        longer = F.zip_with(f"{name}{reached}", F.slice(
            f"{name}{step}", F.lit(reached + 1), F.greatest(F.size(f"{name}{step}") - reached, F.lit(0))), join)
        reached += step
        texts = texts.withColumn(f"{name}{reached}", longer)
    return texts


def _code(print_: Column) -> Column:
    return F.shiftrightunsigned(print_, PLACE_BITS)


def _place(print_: Column) -> Column:
    return print_.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int")


def _blocks(rows: DataFrame) -> list[DataFrame]:
    """Rows in parts of about BLOCK rows."""
    rows = reliable_checkpoint(rows)
    parts = -(-rows.count() // BLOCK)
    return [rows.where(F.pmod(F.xxhash64("_item_words", "_item_at"), F.lit(parts)) == i) for i in range(parts)]


def contamination(docs: DataFrame, benchmark: DataFrame, key: str, item: str, text: str,
                  params: WinnowingParams = WinnowingParams()) -> DataFrame:
    """One row (key, n_words, n_hit, items) for each document.

    Words are runs of digits, letters and characters beyond ASCII, lower-cased from A to Z.
    ``n_hit`` counts the words that lie inside a benchmark passage, ``items`` the sorted ids,
    as strings, of the items whose passages occur. Null and empty texts have no words; items
    without words match nothing; an item without id marks words but isn't listed. Keys must
    be unique and not null.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item).cast("string").alias("_item"), ascii_words(F.col(text)).alias("_item_words"))
    # Items with the same words are one row with several ids.
    items = items.where(F.size("_item_words") > 0).groupBy("_item_words").agg(F.collect_set("_item").alias("_items"))
    long = _with_fingerprints(items.where(F.size("_item_words") >= params.window).withColumnRenamed("_item_words", "_words"), params)
    # A fingerprint takes along just the words of the passages that may have kept it, so an item's
    # rows grow in proportion to its length.
    reach = params.window - params.gram
    at = _place(F.col("_print"))
    long = long.select(F.explode_outer("_prints").alias("_print"), "_words", "_items").select(
        _code(F.col("_print")).alias("_code"), F.least(at, F.lit(reach)).alias("_item_at"),
        F.slice("_words", F.greatest(at - reach, F.lit(0)) + 1, F.lit(reach + params.window)).alias("_item_words"), "_items")
    # A row without words that every document finds, so that each has a row in the result.
    marker = spark.range(1).select(
        _code(F.lit(MARKER).cast("long")).alias("_code"), F.lit(0).alias("_item_at"),
        F.array().cast("array<string>").alias("_item_words"), F.array().cast("array<string>").alias("_items"))
    short = items.where(F.size("_item_words") < params.window).select(
        F.get("_item_words", F.lit(0)).alias("_first"), F.lit(0).alias("_item_at"), "_item_words", "_items")

    worded = docs.select(F.col(key).alias("_doc"), ascii_words(F.col(text)).alias("_words"))
    found = [_long_hits(worded, block, params) for block in _blocks(long.unionByName(marker))]
    found += [_short_hits(worded, block) for block in _blocks(short)]
    hits = reduce(DataFrame.unionByName, found).groupBy("_doc").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("_spans")))).alias("_spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("_items")))).alias("items"))
    return hits.select(F.col("_doc").alias(key), "n_words", _covered("_spans").alias("n_hit"), "items")


def _long_hits(worded: DataFrame, items: DataFrame, params: WinnowingParams) -> DataFrame:
    """Spans of documents that equal a window of an item, for each joint fingerprint. The
    marker adds a row without spans for each document.

    The words stand beside every fingerprint, but as a reference: only rows that find a
    partner are written out. The outer explode changes no result, since a null fingerprint
    has no partner; after an inner one, Spark would test the array's size below the steps that
    make it and so work it out again for every element.
    """
    reach = params.window - params.gram
    prints = _with_fingerprints(worded, params).select("_doc", "_words",
        F.explode_outer(F.concat(F.array(F.lit(MARKER).cast("long")), F.coalesce("_prints", F.array().cast("array<bigint>")))).alias("_print"))
    prints = prints.select("_doc", "_words", _code(F.col("_print")).alias("_doc_code"), _place(F.col("_print")).alias("_at"))
    joined = prints.join(F.broadcast(items), F.col("_doc_code") == F.col("_code"))
    shift = F.col("_at") - F.col("_item_at")
    first = F.greatest(F.col("_at") - reach, shift, F.lit(0))
    last = F.least(F.col("_at"), F.size("_words") - params.window, shift + F.size("_item_words") - params.window)
    starts = F.filter(
        F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>")),
        lambda s: F.slice("_words", s + 1, F.lit(params.window)) == F.slice("_item_words", s - shift + 1, F.lit(params.window)))
    return _spans(joined.withColumn("_starts", starts), F.lit(params.window))


def _short_hits(worded: DataFrame, items: DataFrame) -> DataFrame:
    """Spans of documents that equal a short item as a whole."""
    length = F.size("_item_words")
    words = worded.select("_doc", "_words", F.posexplode("_words").alias("_at", "_word"))
    joined = words.join(F.broadcast(items), (F.col("_word") == F.col("_first")) & (
        F.slice("_words", F.col("_at") + 1, length) == F.col("_item_words")))
    return _spans(joined.withColumn("_starts", F.array("_at")), length)


def _spans(found: DataFrame, length: Column) -> DataFrame:
    # Rows without spans stay: Spark would make a filter part of the join, which then writes
    # out the words for every row it reads.
    return found.select(
        "_doc", F.size("_words").alias("n_words"),
        F.transform("_starts", lambda s: F.struct(s.alias("start"), (s + length).alias("stop"))).alias("_spans"),
        F.when(F.size("_starts") > 0, F.col("_items")).alias("_items"))


def _covered(spans: str) -> Column:
    """Positions covered by sorted spans, those in several of them counted once."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("covered"))

    def add(total: Column, span: Column) -> Column:
        fresh = F.greatest(span["stop"] - F.greatest(span["start"], total["end"]), F.lit(0))
        return F.struct(F.greatest(total["end"], span["stop"]).alias("end"), (total["covered"] + fresh).alias("covered"))

    return F.aggregate(spans, start, add, lambda total: total["covered"])
