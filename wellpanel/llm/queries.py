"""Jobs over a folder of Parquet tables that apply the text operators to the whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellpanel.llm.bpe_transducer import with_bpe
from wellpanel.llm.decontamination import with_benchmark_hits
from wellpanel.llm.exact_copies import with_exact_groups
from wellpanel.llm.host_rules import MEASURES, with_quality_verdicts
from wellpanel.llm.id_files import read_ids, write_ids
from wellpanel.llm.interleaved_shards import with_interleaved_shards
from wellpanel.llm.main_text import with_main_text
from wellpanel.llm.phrases import collocations
from wellpanel.llm.simhash_groups import with_simhash_groups
from wellpanel.llm.token_counts import with_token_counts
from wellpanel.llm.toxicity import held_out, train_toxicity, with_toxicity
from wellpanel.llm.whitening import with_whitening
from wellpanel.sources.tables import new_scratch_dir, read_parquet_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def compressed_ids_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document's ids lie in a compressed file set of all documents, read back from it."""
    path = new_scratch_dir(spark, "ids")
    write_ids(read_parquet_table(spark, source_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_ids(spark, path, ids=False)


def bpe_round_trip_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the text decoded from them."""
    docs = read_parquet_table(spark, source_dir, "documents")
    outputs = ["n_tokens", "ids_sha256", "decoded_sha256"]
    return with_bpe(docs, tokenizer_file("byte_bpe_50k.json"), outputs, keep=["doc_id"])


def token_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's size in bytes and tokens, and whether it exceeds a context of 4,096."""
    docs = read_parquet_table(spark, source_dir, "documents")
    return with_token_counts(docs, tokenizer_file("piece_bpe_32k.model"), keep=["doc_id"])


def interleaved_shards_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents dealt to 16 shards with equal row counts and the same mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    docs = read_parquet_table(spark, source_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    sharded = with_interleaved_shards(docs, shards=16)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")


def toxicity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's toxicity, learned from labels outside a held-out third."""
    docs, labels = (read_parquet_table(spark, source_dir, t) for t in ("documents", "labels"))
    out = held_out("doc_id", folds=3, fold=1)
    scored = with_toxicity(docs, train_toxicity(docs, labels.where(~out)), keep=["doc_id"])
    return scored.select("doc_id", out.alias("held_out"), "score", "predicted")


def simhash_groups_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest document of its near-duplicate group."""
    docs = read_parquet_table(spark, source_dir, "documents")
    return with_simhash_groups(docs, keep=["doc_id"]).select("doc_id", "fingerprint", "component_id")


def main_text_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    return with_main_text(read_parquet_table(spark, source_dir, "pages"), keep=["page_id", "url"])


def quality_verdicts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measures of each document and whether it stays, given its host's record."""
    docs = read_parquet_table(spark, source_dir, "documents")
    judged = with_quality_verdicts(docs, keep=["doc_id"])
    return judged.select("doc_id", *MEASURES, "base_failed", "kept")


def benchmark_hits_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document is copied from benchmark items, and from which."""
    docs, items = (read_parquet_table(spark, source_dir, t) for t in ("documents", "benchmark"))
    found = with_benchmark_hits(docs, items, keep=["doc_id"])
    digest = F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", "n_items", digest, "contaminated")


def exact_groups_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which document stays of those with equal texts."""
    return with_exact_groups(read_parquet_table(spark, source_dir, "documents"), keep=["doc_id"])


def collocations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The strongest phrases of two and three words in each language."""
    return collocations(read_parquet_table(spark, source_dir, "documents"))


def whitened_vectors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding on the first 32 principal components of all, a row for each component.

    deviation is NULL where it exceeds a long, which takes tens of millions of vectors.
    """
    rows, fit = with_whitening(read_parquet_table(spark, source_dir, "embeddings"), keep=["vec_id"])
    each = rows.select("vec_id", F.posexplode("whitened").alias("place", "whitened"), F.col("deviation").try_cast("long").alias("deviation"))
    explained = F.array(*map(F.lit, fit.explained)).cast("array<double>")
    return each.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(fit.identity_error).alias("identity_error"),
    )
