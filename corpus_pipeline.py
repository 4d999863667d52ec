"""Turns a table of documents into files of token ids for training.

Each stage reads what the one before it wrote. All but the last return documents
with the same columns: toxic ones are dropped, then near duplicates, then those
that hold benchmark items; sources are mixed to their weights; at last the text is
tokenized and written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.llm.decontamination import mark_benchmark_items
from jobtrail.llm.similar_documents import keep_one_of_each_group
from jobtrail.llm.source_mixing import mixed_documents
from jobtrail.llm.tables import read_table
from jobtrail.llm.token_files import export_tokens
from jobtrail.llm.toxicity import learn_toxicity, toxicity_of
from jobtrail.session import materialize

MAX_TOXICITY = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with an estimated toxicity below ``MAX_TOXICITY``."""
    model = learn_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity_of(F.col("text"), model) < MAX_TOXICITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its runs of five words."""
    return keep_one_of_each_group(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, also none with light edits."""
    marked = mark_benchmark_items(docs, read_table(spark, sf_dir, "benchmark"))
    return marked.where(F.size("benchmark_items") == 0).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their weights, in training order."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Files of token ids in training order; one row per document as read back from them.

    The mix was written in training order, so a row's place in its files is its place in training.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    order = F.struct("_metadata.file_name", "_metadata.row_index")
    return export_tokens(docs, path, end_id=1, by_word=True, width=2, order=order)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
