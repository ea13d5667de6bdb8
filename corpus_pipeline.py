"""From raw documents to packed training sequences.

Every stage takes the documents that the one before kept, and is stored before the
next begins. Run the whole pipeline with `run`, or single stages by their functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.context import fresh_path, work_dir
from ledgerlake.llm import packing, quality
from ledgerlake.llm.contamination import find_contamination
from ledgerlake.llm.near_duplicates import near_duplicates
from ledgerlake.llm.queries import SEQUENCE_TOKENS, is_contaminated, tokenizer_definition
from ledgerlake.llm.repeated_passages import remove_repeats
from ledgerlake.sources.tables import read_table


def _with_own_columns(docs: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply an operator that adds columns, out of reach of the documents' own columns of the same names."""
    own = {c: c if c in ("doc_id", "text") else f"_own_{i}" for i, c in enumerate(docs.columns)}
    result = operator(docs.select(*(F.col(c).alias(name) for c, name in own.items())))
    return result.select(*(F.col(name).alias(c) for c, name in own.items()))


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules and the isolation forest.

    Null and blank texts have no words, so they go. Documents without an id are judged
    like all others; repeated rows stay or go together.
    """
    model = quality.fit(docs, read_table(spark, sf_dir, "labels"))
    return _with_own_columns(docs, lambda own: quality.judge(own, model).where("kept"))


def _tell_apart(docs: DataFrame) -> DataFrame:
    """Add `_key`, one for each text under an id: the doc_id, or a hash of id and text for further texts."""
    text = F.xxhash64("text")
    texts = docs.groupBy("doc_id").agg(F.min(text).alias("_first"), F.max(text).alias("_last"))
    shared = texts.where("_first <> _last").drop("_last").checkpoint()
    if shared.isEmpty():
        return docs.withColumn("_key", F.col("doc_id"))
    further = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)
    return docs.join(shared, "doc_id", "left").withColumn("_key", F.when(F.col("_first") != text, further).otherwise(F.col("doc_id")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, once.

    Different texts under one doc_id are judged as documents of their own; only equal
    ones count as the same document. Documents without a doc_id all stay.
    """
    work_dir(spark)
    named = _tell_apart(docs.where("doc_id is not null"))
    judged = near_duplicates(named.select(F.col("_key").alias("doc_id"), "text"))
    kept = judged.where("kept").select(F.col("doc_id").alias("_key")).distinct()
    once = named.join(kept, "_key").dropDuplicates(["_key"]).select(docs.columns)
    return once.unionByName(docs.where("doc_id is null"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages that earlier documents hold; documents left without a word go.

    The rest of a text keeps its line breaks. Null and blank texts have no words, so
    they go. Documents without an id come after all others. n_chars, if there is such
    a column, is set anew.
    """

    def cut(own: DataFrame) -> DataFrame:
        text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
        return remove_repeats(own, keep_layout=True).where("n_words > n_removed").withColumn("text", text)

    left = _with_own_columns(docs, cut)
    return left.withColumn("n_chars", F.length("text").cast(left.schema["n_chars"].dataType)) if "n_chars" in left.columns else left


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark passages to speak of.

    Null and blank texts hold none, so they stay.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _with_own_columns(docs, lambda own: find_contamination(own, benchmark).where(~is_contaminated()))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in training sequences: one row for each piece of at most SEQUENCE_TOKENS tokens.

    A null or blank text is a piece that holds only the token which ends a document.
    """
    work_dir(spark)
    pieces = packing.cut_pieces(docs, tokenizer_definition(), SEQUENCE_TOKENS)
    return packing.pack(pieces.drop("ids").checkpoint(), SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", drop_poor_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark contamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under `sf_dir`; the result of each is stored in the shared work folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        result = stage(spark, docs, sf_dir)
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
