"""From raw documents to training batches, stage by stage.

Each stage takes (spark, docs, source_dir) and works on all documents that the
one before it kept.  All but the last return documents with all their columns.
An empty table passes through every stage; NULL texts fail the quality rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.credential_links import find_credentials, redacted
from mercato.llm.decontamination import find_benchmark_passages
from mercato.llm.frames import small_batches, stored
from mercato.llm.jobs import default_tokenizer
from mercato.llm.length_buckets import pack_by_length
from mercato.llm.quality_forest import judge_quality
from mercato.llm.simhash_dedup import drop_near_duplicates
from mercato.llm.tokenizing import shared_tokenizer

_TEXT, _ID = "document.text", "document.doc_id"


def _whole(docs: DataFrame) -> DataFrame:
    """Each document in one column, apart from what an operator adds."""
    small_batches(docs.sparkSession)
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that rules or the isolation forest reject."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    return judge_quality(_whole(docs), labels, id_col=_ID, text_col=_TEXT).filter("kept").select("document.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave one document of each group of near copies."""
    return drop_near_duplicates(_whole(docs), id_col=_ID, text_col=_TEXT).select("document.*")


def decontamination(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    return find_benchmark_passages(_whole(docs), benchmark, text_col=_TEXT).filter("n_hit = 0").select("document.*")


def secret_scan(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Black out credentials in the texts."""
    found = find_credentials(_whole(docs), text_col=_TEXT)
    return (found.withColumn("document", F.col("document").withField("text", redacted(F.col(_TEXT), F.col("secrets"))))
            .select("document.*"))


def packing(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Assign documents to padded batches of similar length."""
    small_batches(spark)
    return pack_by_length(docs, shared_tokenizer(spark, default_tokenizer())).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secret scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each is stored before the next begins."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
