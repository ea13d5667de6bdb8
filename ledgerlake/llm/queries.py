"""Each corpus operator over the whole of its table, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.context import fresh_path, work_dir
from ledgerlake.llm import language, packing, quality, toxicity, training_order, windows
from ledgerlake.llm.contamination import find_contamination
from ledgerlake.llm.importance import resample
from ledgerlake.llm.near_duplicates import near_duplicates
from ledgerlake.llm.repeated_passages import remove_repeats
from ledgerlake.llm.samples import held_out
from ledgerlake.llm.shards import assign_shards
from ledgerlake.llm.url_rules import UrlIndex, judge_urls
from ledgerlake.sources.tables import read_table

URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
SHARDS = 16
SEQUENCE_TOKENS = 2048
WINDOW_TOKENS = 1024
ORDER_KEY = 20_240_601
SLOTS_PER_SHARD = 8192


def tokenizer_definition(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's definition from the folder in TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that an earlier document's 13-word passages hold, and a digest of the rest."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = F.sha2(F.coalesce("kept_text", F.lit("")), 256).alias("kept_sha256")
    return remove_repeats(documents).select("doc_id", "n_words", "n_removed", kept)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the crawl rules allow or block each page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, UrlIndex.build(URL_RULES)).select("page_id", "host", "path", "rule", "verdict")


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus as token sequences in training order: slot, shard, whose tokens, and their digest."""
    documents = read_table(spark, data_dir, "documents")
    sequences = training_order.cut_sequences(documents, tokenizer_definition(), SEQUENCE_TOKENS)
    written = training_order.write_training_order(sequences, fresh_path(spark, "training-order"), ORDER_KEY, SLOTS_PER_SHARD)
    return written.select("slot", "shard", "doc_ids", "length", F.crc32("tokens").alias("tokens_crc32"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard and a slot for every document, by its id and the number of shards alone."""
    placed = assign_shards(read_table(spark, data_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learnt from labels outside the held-out quarter."""
    documents = read_table(spark, data_dir, "documents")
    model = toxicity.fit(documents, read_table(spark, data_dir, "labels"))
    return toxicity.score(documents, model, ["doc_id"]).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, and the one of each that stays."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document piece in training sequences that are as full as can be."""
    work_dir(spark)
    pieces = packing.cut_pieces(read_table(spark, data_dir, "documents"), tokenizer_definition(), SEQUENCE_TOKENS)
    return packing.pack(pieces.drop("ids").checkpoint(), SEQUENCE_TOKENS)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, and which items they spoil."""
    found = find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), ["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array("items"), ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
        "longest_match",
    )


def is_contaminated() -> Column:
    """A twentieth of a document's words or more lie in benchmark passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from the known ones outside the held-out quarter."""
    documents = read_table(spark, data_dir, "documents")
    predicted = language.predict(documents, language.fit(documents), ["doc_id"])
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics of every document, and whether it is good enough to stay."""
    documents = read_table(spark, data_dir, "documents")
    return quality.judge(documents, quality.fit(documents, read_table(spark, data_dir, "labels")), ["doc_id"])


def importance_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarter of the corpus that is drawn for its likeness to the benchmark's wording, and every document's weight."""
    drawn = resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def packed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document piece in windows of WINDOW_TOKENS byte-level tokens."""
    work_dir(spark)
    pieces = windows.cut_windows(read_table(spark, data_dir, "documents"), tokenizer_definition("byte_bpe_50k.json"), WINDOW_TOKENS)
    return windows.place_pieces(pieces.checkpoint(), WINDOW_TOKENS)
