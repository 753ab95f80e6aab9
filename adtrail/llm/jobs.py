"""Jobs that prepare the document, embedding and conversation tables of a folder.

Each takes (spark, folder) and returns a DataFrame over the whole table. The folder holds
``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding) and ``conversations``
(conv_id, turn, role, text) as Parquet.
"""

from __future__ import annotations

import os
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm import (
    chat, decontamination, language, licenses, lines, quality, runs, search, sharding, simhash, tokens, toxicity, vectors,
)
from adtrail.llm.samples import class_sample, fold, read_table

SAMPLE_PER_CLASS = 2000  # labelled texts of each class that a classifier is fitted on
LIKELY = 0.3  # score from which a document counts as toxic, or as good
SHINGLE, DISTANCE = 4, 4  # words of a SimHash shingle, bits in which near-copies may differ
CONTAMINATED = 20  # a document is contaminated if one word in this many is a benchmark's
SHARDS = 40
ROW_BYTES = 16  # that a stored document takes beside its text
BEST = 50  # documents listed for each benchmark item
VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is toxic, learnt from three of four labelled documents."""
    docs = read_table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    labels = read_table(spark, folder, "labels").where(~held_out)
    model = toxicity.train(*class_sample(labels, docs, "doc_id", "toxic", "text", SAMPLE_PER_CLASS))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LIKELY).cast("int"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learnt from two of three documents with a known one."""
    docs = read_table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = language_model(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"),
                       language.identify_language(F.col("text"), model).alias("_found")).select(
        "doc_id", "held_out", "_found.*")


def language_model(docs: DataFrame) -> language.LanguageModel:
    """A model of the languages that ``lang`` names, from a bounded sample of ``docs``."""
    sample, _ = class_sample(docs, docs, "doc_id", "lang", "text", language.SAMPLE_PER_LANGUAGE)
    return language.train(sample)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that each document is of good quality, learnt from four of five labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    labels = read_table(spark, folder, "labels").where(~held_out)
    model = quality.train(*class_sample(labels, docs, "doc_id", "quality", "text", SAMPLE_PER_CLASS))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LIKELY).cast("int"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document, and digests of its ids and of what they decode to."""
    tokenizer = tokens.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    encoded = read_table(spark, folder, "documents").select(
        "doc_id", tokens.encode_text(F.col("text"), tokenizer).alias("ids"))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(tokens.decode_ids(F.col("ids"), tokenizer), 256).alias("decoded_sha256"))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and the group of near-copies that it belongs to."""
    docs = read_table(spark, folder, "documents")
    prints = docs.select("doc_id", simhash.simhash(F.col("text"), SHINGLE).alias("print"))
    return simhash.near_copies(prints, "doc_id", "print", DISTANCE).select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def document_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of each document go because other documents keep them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return lines.drop_repeated_lines(docs, "doc_id", "text").select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))

def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in each document, and whether they make up a twentieth of it."""
    docs, items = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    found = decontamination.contamination(docs, items, "doc_id", "item_id", "text")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))


def document_runs(docs: DataFrame) -> DataFrame:
    """Stretches of each text of (doc_id, text) rows that repeat with a period: how many, the
    longest, and digests of all of them and of the text without the repeats."""
    found = docs.select("doc_id", runs.find_runs(F.col("text")).alias("_found")).select("doc_id", "_found.*")
    longest = F.array_min(F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"])))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("_top", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        F.col("_top.start"), (-F.col("_top.col1")).alias("length"), F.col("_top.period"),
        F.floor(-1000 * F.col("_top.col1") / F.col("_top.period")).alias("exponent_milli"),
        F.sha2(F.concat_ws("", listed), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each document, and the shard it would have if there were one more."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"))
    placed = sharding.with_shard(docs, "doc_id", sharding.build_tree(SHARDS))
    grown = sharding.with_shard(placed, "doc_id", sharding.build_tree(SHARDS + 1), "grown_shard")
    return sharding.with_slot(grown, "shard").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that rank highest for each benchmark item."""
    return search.best_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"),
                               "doc_id", "item_id", "text", BEST)


def is_contaminated() -> Column:
    return (F.col("n_hit") > 0) & (CONTAMINATED * F.col("n_hit") >= F.col("n_words"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License names and notices in each document. The score is 1 with a notice, that is
    wording that licenses the text, a half with a mere name, and 0 without either."""
    found = read_table(spark, folder, "documents").select("doc_id", licenses.find_licenses(F.col("text")).alias("_found"))
    found = found.select("doc_id", "_found.*")
    names = F.filter("places", lambda p: p["label"].isin(*licenses.NAMES))
    found = found.withColumn("_names", names)
    labels = [F.array_join(F.array_sort(F.array_distinct(F.col(c)["label"])), ",") for c in ("_names", "places")]
    return found.select(
        "doc_id", "n_words", F.size("_names").cast("long").alias("n_base"),
        F.array_min(F.col("_names")["start"]).alias("first_word"), F.array_max(F.col("_names")["start"]).alias("last_word"),
        labels[0].alias("base_labels"), labels[1].alias("labels"),
        F.when(F.size("places") > F.size("_names"), 1.0).when(F.size("_names") > 0, 0.5).otherwise(0.0).alias("score"))


def embedding_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Links of each embedding with others at a cosine of 0.9 or more, and its group."""
    return vectors.near_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding", 0.9)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Each conversation of (conv_id, turn, role, text) rows formatted as training text, and
    digests of what reading that text gives back: all turns, and what the loss mask covers."""
    @F.arrow_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string")
    def read_back(formatted: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, learnt in zip(formatted, spans, strict=True):
            data = text.as_py().encode("utf-8")
            turns = chat.read_turns(data)
            said = b"".join(chat.unescape(data[s["start"]:s["start"] + s["length"]]) for s in learnt.as_py())
            rows.append({"n_turns": len(turns),
                         "turns_sha256": sha256(b"".join(b"%s\n%s\n" % turn for turn in turns)).hexdigest(),
                         "loss_chars": len(said.decode("utf-8")), "loss_sha256": sha256(said).hexdigest()})
        return pa.array(rows, pa.struct([("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                                         ("loss_chars", pa.int64()), ("loss_sha256", pa.string())]))

    formatted = chat.format_conversations(conversations, "conv_id", "turn", "role", "text")
    return formatted.select("conv_id", read_back("formatted", "loss_spans").alias("_read"),
                            F.char_length("formatted").cast("long").alias("formatted_chars")).select(
        "conv_id", "_read.*", "formatted_chars")
