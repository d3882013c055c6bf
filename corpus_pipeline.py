"""From raw documents to training sequences, in five stages.

Each stage gets all that its predecessor kept. `run` writes every stage as Parquet under the shared
folder that `spark.checkpoint.dir` names and reads it again for the next one, so a lost executor
never sets the work back by more than a stage.

Every stage takes an empty table and returns an empty one, and carries columns that it doesn't know.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.llm.decontamination import without_leaks
from lapsekit.llm.near_duplicates import one_of_each_group
from lapsekit.llm.packing import pack_documents
from lapsekit.llm.phrases import remove_repeated_passages
from lapsekit.llm.rule_ensemble import learn_score
from lapsekit.llm.text_statistics import MEASURES, text_statistics
from lapsekit.session import checkpoint_root, run_folder

#: Documents below this probability of being good go.
MIN_QUALITY = 0.3
#: A passage of this many words is cut if an earlier document has it.
PASSAGE_WORDS = 25
SEQUENCE_TOKENS = 1024


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier, learned from `labels`, rejects.

    A null or empty text is judged like any other, by its statistics (all 0). Repeated rows fare alike.
    Without labels every document stays.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality")
    checkpoint_root(spark)
    lessons = text_statistics(docs.select("doc_id", "text").join(labels, "doc_id"), "doc_id", "quality").checkpoint()
    judged = text_statistics(docs.select("text", F.struct(*docs.columns).alias("document")), "document")
    return judged.where(learn_score(lessons, MEASURES) >= MIN_QUALITY).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest doc_id.

    Null texts and those without words all stay. Of a repeated row one stays.
    """
    return one_of_each_group(docs, shingle_words=5, similarity=0.8)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has.

    Texts without such a passage stay as they are, null and empty ones too; documents that lose all
    their words go. Rows that share a doc_id cut nothing from each other.
    """
    cut = remove_repeated_passages(docs, PASSAGE_WORDS, carry=tuple(docs.columns))
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("carried.text"))
    new = {"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}
    left = cut.where((F.col("n_removed") < F.col("n_words")) | (F.col("n_words") == 0))
    return left.select(*(new.get(x, F.col(f"carried.{x}")).alias(x) for x in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of `benchmark`. Null and empty texts hold none; repeated rows fare alike."""
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences with a steady mixture of sources.

    A null or empty text gives only the token that ends it. Each of several equal rows is packed.
    """
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the `documents` under `sf_dir`; returns the pieces of the packed sequences."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
