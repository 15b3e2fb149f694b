"""Prepare a document table for training: filter, deduplicate, decontaminate and encode it.

Each stage takes (spark, docs, sf_dir) and returns the documents it keeps, with their columns as
given; the last one adds token ids. run() applies the stages to the documents of a folder of
Parquet tables and writes every stage's result, from which the next one reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellpanel.llm.bpe_transducer import with_bpe
from wellpanel.llm.decontamination import n_words, with_benchmark_hits
from wellpanel.llm.host_rules import with_quality_verdicts
from wellpanel.llm.queries import tokenizer_file
from wellpanel.llm.simhash_groups import with_simhash_groups
from wellpanel.llm.toxicity import train_toxicity, with_toxicity
from wellpanel.sources.tables import read_parquet_table, stored


#: Shorter items of a benchmark, such as a single name, also stand in texts that copy nothing.
LEAST_ITEM_WORDS = 10


def with_whole_rows(docs: DataFrame, *used: str) -> DataFrame:
    """The used columns beside each row as a whole, document, from which a stage returns it as
    given, whatever columns it makes itself."""
    return docs.select(F.struct("*").alias("document"), *used)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A model trained on the labelled documents scores them all, repeated rows each. Documents
    without text are not toxic; without labels or documents, none are dropped."""
    model = train_toxicity(docs, read_parquet_table(spark, sf_dir, "labels"))
    return with_toxicity(with_whole_rows(docs), model, "document.text").where("predicted = 0").select("document.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without text, with under 20 words or much repetition go, and those of bad hosts.
    Repeated rows count each; documents without a source count as one host."""
    judged = with_quality_verdicts(with_whole_rows(docs, "text", "source"), keep=["document"])
    return judged.where("kept").select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id stays; of repeated rows, one. Documents without text
    are a group."""
    grouped = with_simhash_groups(with_whole_rows(docs, "doc_id", "text"), keep=["doc_id", "document"])
    return grouped.where("doc_id <=> component_id").dropDuplicates(["group"]).select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold ten consecutive words of a benchmark item go; repeated rows all do.
    Documents without text stay, and an empty benchmark drops none."""
    items = read_parquet_table(spark, sf_dir, "benchmark").where(n_words(F.col("text")) >= LEAST_ITEM_WORDS)
    found = with_benchmark_hits(with_whole_rows(docs, "text"), items, window=LEAST_ITEM_WORDS, keep=["document"])
    return found.where("NOT contaminated").select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the columns ids and n_tokens, in place of any with these names; documents without text
    have no ids."""
    return with_bpe(docs, tokenizer_file("byte_bpe_50k.json"), ["ids", "n_tokens"])


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_parquet_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
