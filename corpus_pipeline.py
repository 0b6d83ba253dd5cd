"""From raw documents to packed training sequences: filter, remove copies, mix and pack.

Each stage takes the documents that the stage before it left and returns those that it leaves; the last returns the
token pieces with their places in sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telcolake.llm.common import stored
from telcolake.llm.exact_dedup import without_exact_duplicates
from telcolake.llm.mixing import mixed_documents
from telcolake.llm.packing import packed, token_pieces
from telcolake.llm.quality import good_documents
from telcolake.llm.simhash import without_near_duplicates
from telcolake.llm.tokens import tokenizer_file
from telcolake.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents that the quality classifier rejects."""
    return good_documents(docs, read_table(spark, tables_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of each group of documents with equal texts."""
    return without_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one of each group of documents whose SimHashes nearly agree."""
    return without_near_duplicates(docs, words=3, distance=2)


def mix_domains(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw documents so that good, poor and toxic text have their target shares of all tokens."""
    return mixed_documents(docs, read_table(spark, tables_dir, "labels"), tokenizer_file(TOKENIZER))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' token ids into sequences of 2048."""
    return packed(token_pieces(docs, tokenizer_file(TOKENIZER)))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources to target weights", mix_domains),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; each stage's result is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
