"""Jobs that apply the text operators to whole tables.

Each takes (spark, source_dir), where source_dir holds the Parquet tables
documents, pages, benchmark, labels and embeddings.  Most return a row for each row of their table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import (byte_pairs, credential_links, decontamination, length_buckets, phrase_mining, quality_forest,
                         sharding, simhash_dedup, token_blocks, tokenizing, toxicity, url_language_model, warc_archives,
                         whitening)
from mercato.llm.frames import small_batches
from mercato.llm.url_language_model import Rule
from mercato.session import scratch_path

URL_RULES = [Rule("net", "/", False), Rule("example.net", "/en/", True),
             Rule("example.com", "/de/", False), Rule("org", "/fr/", True)]
SHARDS = 40


def default_tokenizer() -> str:
    """Path of the word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    small_batches(spark)
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which pages to keep by their URL, by rules and a language model of URLs."""
    pages = _table(spark, source_dir, "pages").select("page_id", "url")
    return (url_language_model.judge_urls(pages, URL_RULES)
            .select("page_id", "host", "path", "rule", "verdict", "score"))


def token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token ids of all documents in files, and where each document stands in them."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    path = scratch_path(spark, "tokens")
    files = max(docs.rdd.getNumPartitions(), int(spark.conf.get("spark.sql.shuffle.partitions")))
    token_blocks.write_token_blocks(docs, path, tokenizing.shared_tokenizer(spark, default_tokenizer()), files)
    return (token_blocks.read_token_blocks(spark, path, with_ids=False)
            .select(F.col("id").alias("doc_id"), "start", "n_tokens", "ids_crc32"))


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    found = decontamination.find_benchmark_passages(
        _table(spark, source_dir, "documents").select("doc_id", "text"), _table(spark, source_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule statistics of each document and whether to keep it."""
    judged = quality_forest.judge_quality(_table(spark, source_dir, "documents").select("doc_id", "text"),
                                          _table(spark, source_dir, "labels"))
    return judged.select("doc_id", *quality_forest.COUNTS, "base_failed", "kept", "anomaly")


def packed_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batch and place of each document when packed by length."""
    packed = length_buckets.pack_by_length(_table(spark, source_dir, "documents"),
                                           tokenizing.shared_tokenizer(spark, default_tokenizer()))
    return packed.withColumnRenamed("id", "doc_id")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to web archives and list the records that the archives hold."""
    pages = _table(spark, source_dir, "pages").select("page_id", "url", "html")
    path = scratch_path(spark, "archives")
    warc_archives.write_archives(warc_archives.with_revisits(pages, "page_id", "html"), path, "page_id", "url", "html")
    number = lambda name: F.when(F.col(name) != "", F.col(name)).cast("long")
    return warc_archives.read_archives(spark, path, with_payload=False).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"), "target_uri", "problem")


def leaked_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in each document, by kind and place."""
    found = credential_links.find_credentials(_table(spark, source_dir, "documents").select("doc_id", "text"), keep_text=False)
    base = F.filter("secrets", lambda s: s["kind"].isin(credential_links.BASE_KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, credential_links.BASE_KINDS),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def held_out(doc_id: Column) -> Column:
    """The fifth of documents whose labels are kept for measuring."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5)) == 0


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of each document, learned from the labels that are not held out."""
    scored = toxicity.score_toxicity(_table(spark, source_dir, "documents").select("doc_id", "text"),
                                     _table(spark, source_dir, "labels").filter(~held_out(F.col("doc_id"))))
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                         F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint of each document and the group of near copies it belongs to."""
    groups = simhash_dedup.near_duplicate_groups(_table(spark, source_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"),
                         F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard of each document, for shards of near-equal bytes that keep equal texts together where they fit."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = _table(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        sharding.sort_key(text, F.col("doc_id")).alias("key"))
    return sharding.shard_by_size(rows, "key", "size", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"), "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four strongest components of each embedding, whitened."""
    vectors = _table(spark, source_dir, "embeddings").select("vec_id", "embedding")
    return whitening.whiten(vectors).select("vec_id", "component", "n", F.col("deviation").try_cast("long").alias("deviation"),
                                            "whitened", "explained", "identity_error")


def byte_pair_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of the byte-level tokens of each document and of the text that they decode to."""
    vocabulary = byte_pairs.shared_byte_pairs(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    tokens = (_table(spark, source_dir, "documents").select("doc_id", byte_pairs.encoded(F.col("text"), vocabulary).alias("tokens"))
              .select("doc_id", "tokens.*"))
    return tokens.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                         F.sha2(byte_pairs.decoded(F.col("ids"), F.col("ends"), vocabulary), 256).alias("decoded_sha256"))


def corpus_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrase_mining.mine_phrases(_table(spark, source_dir, "documents").select("lang", "text"))
