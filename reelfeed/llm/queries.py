"""Queries that run the corpus operators with default settings on a directory of Parquet tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfeed.llm.bpe import BytePairCodec, encode_and_decode
from reelfeed.llm.columns import text_or_empty
from reelfeed.llm.decontamination import mark_contamination
from reelfeed.llm.exact_dedup import find_exact_duplicates
from reelfeed.llm.language import identify_language, train_language_model
from reelfeed.llm.line_dedup import drop_boilerplate
from reelfeed.llm.quality import score_quality, train_quality_model
from reelfeed.llm.samples import assign_fold
from reelfeed.llm.sharding import (
    RecordFields,
    ShardMap,
    ShardMapStore,
    assign_shard_positions,
    rebalance,
)
from reelfeed.llm.simhash import find_near_duplicates
from reelfeed.llm.toxicity import score_toxicity, train_toxicity_model
from reelfeed.llm.warc_format import REVISIT
from reelfeed.llm.warc_reader import read_index, read_records, resolve_revisits
from reelfeed.llm.warc_writer import write_packages
from reelfeed.scratch import as_table, create_work_folder

SHARDS = 16
RANK_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the default BPE vocabulary from ``tokenizer_dir``, or else from ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {RANK_FILE}")
    return BytePairCodec.from_rank_file(Path(tokenizer_dir, RANK_FILE))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 16 shards balanced by bytes, with its position as ``slot``."""
    text_fields = RecordFields.of_texts()
    records = as_table(
        read_table(spark, data_dir, "documents").select(
            "doc_id",
            text_fields.size.alias("size"),
            F.crc32(text_or_empty("text").cast("binary")).alias("text_crc32"),
            F.xxhash64(text_fields.group).alias("text_hash"),
        )
    )
    fields = RecordFields(F.col("doc_id"), F.col("text_hash"), F.col("size"))
    store = ShardMapStore(spark, create_work_folder(spark))
    store.save(ShardMap.striped(SHARDS))
    store.save(rebalance(records, store.load(), fields))
    shard_map = store.load()
    return assign_shard_positions(records, shard_map, fields).select(
        *("doc_id", "size", "text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(shard_map.version).alias("map_version"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id of its near-duplicate group."""
    groups = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, listing the matches and their positions."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    marked = mark_contamination(docs.select("doc_id", "text"), items)
    return marked.select(
        "doc_id", "contaminated", F.size("matches").alias("n_items"), "matches"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = encode_and_decode(docs, load_codec())
    token_ids_str = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(token_ids_str, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of five folds from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_in_fold(0, 5)
    model = train_language_model(docs.filter(~held_out))
    predictions = identify_language(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one of three folds from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _is_in_fold(1, 3)
    forest = train_quality_model(docs, labels.filter(~held_out))
    scored = score_quality(docs.select("doc_id", "text"), forest)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def web_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC packages and read them back, resolving revisit records."""
    packages_dir = create_work_folder(spark) / "packages"
    write_packages(read_table(spark, data_dir, "pages"), packages_dir)
    records = as_table(
        read_records(read_index(spark, packages_dir)).select(
            F.col("page_id").cast("bigint"),
            F.length("payload").cast("bigint").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
            *("record_type", "record_id", "refers_to"),
        )
    )
    metadata_cols = ("page_id", "payload_bytes", "payload_digest")
    is_revisit = F.col("record_type") == REVISIT
    resolved = F.when(is_revisit, F.col("original")).otherwise(F.struct(*metadata_cols))
    return resolve_revisits(records, metadata_cols).select(
        "page_id",
        *(resolved[name].alias(name) for name in metadata_cols[1:]),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one of five folds from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _is_in_fold(0, 5)
    model = train_toxicity_model(docs, labels.filter(~held_out))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "clauses"
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines from each document, using its source as the site key."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return drop_boilerplate(docs, "source")


def _is_in_fold(fold: int, num_folds: int) -> Column:
    """Test fold membership. A null id yields null, so its row is not held out or trained on."""
    return assign_fold("doc_id", num_folds) == fold
