"""Turn a table of raw documents into tokenised training data.

The stages identify languages, remove lines that documents repeat, keep one document of each
group of near-copies, drop documents that contain benchmark passages, and encode the rest. Each
takes (spark, docs, folder) and works on everything its predecessor kept; ``run`` writes
every stage's result as Parquet and reads it again for the next one, so a stopped or slow stage never
repeats earlier work. All stages but the last return the columns of ``documents``.

Every stage accepts empty tables, null and empty texts. Documents without an id are never
compared with others, and stay. Ids should be unique: documents that share one are kept or
dropped together.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm import decontamination, jobs, language, lines, simhash, tokens
from adtrail.llm.samples import limit_batches, read_table
from adtrail.session import checkpoint_dir


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a language: those without any letter go. A missing ``lang`` is filled in,
    with ``und`` if no document names a language to learn."""
    limit_batches(spark)
    model = jobs.language_model(docs)
    found = language.identify_language(F.col("text"), model)["lang_pred"]
    return docs.where(language.has_letter(F.col("text"))).withColumn("lang", F.coalesce("lang", found))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, each without the lines that another document keeps."""
    kept = lines.drop_repeated_lines(docs, "doc_id", "text")
    changed = F.col("n_dropped") > 0
    return kept.withColumns({
        "text": F.when(changed, F.col("kept_text")).otherwise(F.col("text")),
        "n_chars": F.when(changed, F.char_length("kept_text").cast("long")).otherwise(F.col("n_chars")),
    }).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the least id, of each group of near-copies."""
    limit_batches(spark)
    prints = docs.select("doc_id", simhash.simhash(F.col("text"), jobs.SHINGLE).alias("print"))
    groups = simhash.near_copies(prints, "doc_id", "print", jobs.DISTANCE)
    return _without(docs, groups.where(F.col("component_id") != F.col("doc_id")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth are benchmark passages."""
    found = decontamination.contamination(docs, read_table(spark, folder, "benchmark"), "doc_id", "item_id", "text")
    return _without(docs, found.where(jobs.is_contaminated()))


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their packed token ids, and the text as the ids give it back."""
    limit_batches(spark)
    tokenizer = tokens.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY))
    encoded = docs.withColumn("token_ids", tokens.encode_text(F.col("text"), tokenizer))
    return encoded.withColumns({
        "text": tokens.decode_ids(F.col("token_ids"), tokenizer).cast("string"),
        "n_tokens": (F.octet_length("token_ids") / 4).cast("long"),
    })


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """Documents whose id isn't in ``gone``. Hashing the ids spares sorting all texts."""
    return docs.join(gone.select("doc_id").distinct().hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)


STAGES = [
    ("language identification", identify_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-copy removal", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE encoding", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = read_table(spark, folder, "documents")
    written = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{written}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
