"""Jobs over a folder of corpus tables: documents, pages, benchmark and labels.

Each function takes the session and the folder, reads whole tables, and returns a DataFrame.
Tokenizer files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import bpe, byte_bpe, chunk_dedup, collocations, decontamination, host_rules, pii, prefix_counts, quality, simhash, spans, suffix_dedup, warc

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
TOKEN_LIMIT = 512
TRAINING_FOLDS = 5


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_source(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file; the driver reads it, so executors need no such folder."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, digests of its token ids and of the text they decode to."""
    source = tokenizer_source(WORD_TOKENIZER)
    encoded = bpe.encode(table(spark, data_dir, "documents"), source)
    measured = encoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), F.sha2(bpe.as_text("ids"), 256).alias("ids_sha256"))
    decoded = bpe.decode(measured, source, keep=("doc_id", "n_tokens", "ids_sha256"))
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def byte_encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, digests of its byte-level token ids and of the bytes they decode to."""
    ranks = tokenizer_source(MULTILINGUAL_RANKS)
    encoded = byte_bpe.encode(table(spark, data_dir, "documents"), ranks)
    measured = encoded.select("doc_id", "ids", "offsets", F.size("ids").cast("long").alias("n_tokens"), F.sha2("packed", 256).alias("ids_sha256"))
    decoded = byte_bpe.decode(measured, ranks, keep=("doc_id", "n_tokens", "ids_sha256"))
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language, the phrases of two and three words that hold together most."""
    return collocations.collocations(table(spark, data_dir, "documents"))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, by a checksum of their ids, that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % TRAINING_FOLDS == 0


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how likely it is of good quality, by preferences between labelled ones."""
    docs = table(spark, data_dir, "documents").withColumn("held_out", held_out())
    labels = table(spark, data_dir, "labels").where(~held_out())
    scores = quality.score(docs, quality.fit(docs, labels), keep=("doc_id", "held_out"))
    return scores.withColumn("predicted", (F.col("score") >= quality.THRESHOLD).cast("int"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its SimHash fingerprint and the least id in its group of near duplicates."""
    groups = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def host_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its rule counts and whether it and its host pass."""
    return host_rules.judge(table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words stand in benchmark passages, and in which."""
    found = decontamination.contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), decontamination.contaminated().alias("contaminated"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its exact token count and whether it exceeds the limit."""
    docs = table(spark, data_dir, "documents").withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    counted = prefix_counts.prefix_token_counts(docs, tokenizer_source(BYTE_TOKENIZER), keep=("doc_id", "n_bytes"))
    counted = counted.select("doc_id", "n_bytes", prefix_counts.total_tokens(F.col("prefix_tokens")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw web pages as WARC files and report, per page, what the archives hold."""
    records = warc.read_archives(warc.write_archives(table(spark, data_dir, "pages")))

    def page(record_id: str) -> Column:
        return F.regexp_extract(record_id, r"<urn:page:(-?\d+)>", 1).try_cast("long")

    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("record_type") == "revisit", page("refers_to")).alias("refers_to"),
    )


def _with_repeats_removed(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """Per document, its size, what was removed from it, and a digest of what is left."""
    text = F.coalesce("text", F.lit(""))
    found = F.coalesce("spans", F.array().cast("array<struct<start: int, stop: int>>"))
    return docs.select("doc_id", "text").join(repeated, "doc_id", "left").select("doc_id", text.alias("text"), found.alias("spans")).select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), spans.total(F.col("spans")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2(spans.without(F.col("text"), F.col("spans")), 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, what is left of it without passages whose chunks occur earlier."""
    docs = table(spark, data_dir, "documents")
    return _with_repeats_removed(docs, chunk_dedup.repeated_spans(docs))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, what is left of it without bytes in 100-byte strings that occur earlier."""
    docs = table(spark, data_dir, "documents")
    return _with_repeats_removed(docs, suffix_dedup.repeated_spans(docs))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, counts of personal data by rule, and all spans with those the tagger adds."""
    docs = table(spark, data_dir, "documents")
    found = pii.find(docs, pii.train_on(docs))

    def listed(column: str) -> Column:
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, pii.KINDS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
