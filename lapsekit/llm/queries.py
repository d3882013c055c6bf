"""One job per operator, over the tables in a folder."""

from __future__ import annotations

import json
import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsekit.llm import ngram_model, phrases
from lapsekit.llm.decision_list import judge_documents
from lapsekit.llm.decontamination import find_leaks
from lapsekit.llm.filter_audit import audit_filters
from lapsekit.llm.language import identify_language
from lapsekit.llm.near_duplicates import near_duplicate_groups
from lapsekit.llm.packing import pack_documents
from lapsekit.llm.personal_data import KINDS, find_personal_data
from lapsekit.llm.role_repair import format_conversations
from lapsekit.llm.rule_ensemble import learn_score
from lapsekit.llm.text_statistics import MEASURES, SPACES, text_statistics
from lapsekit.llm.url_rules import host_rule, judge_urls, word_rule
from lapsekit.session import checkpoint_root

#: Pages of these hosts and paths are let in or kept out; the longest that fits decides.
SITE_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
#: Where no site rule fits: words that mark a host as junk, by category, and harmless uses of them.
HOST_WORDS = json.loads(resources.files("lapsekit.llm").joinpath("host_words.json").read_text("utf-8"))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table `name` under `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def texts_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 13-word passages that an earlier document has."""
    kept = phrases.remove_repeated_passages(read_table(spark, folder, "documents"), size=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def _fold(of: int) -> Column:
    """The document's fold: crc32 of its id as text, modulo `of`; null without an id."""
    return F.crc32(F.col("doc_id").cast("string")) % of


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of each document under a language model that has seen nine tenths of them."""
    scores = ngram_model.score_texts(read_table(spark, folder, "documents"), train=_fold(10) != 0)
    held_out = F.coalesce(_fold(10) == 0, F.lit(False)).alias("held_out")
    return scores.select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document, by sets of word pairs, and whether it stays."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=2, similarity=0.8)
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")
    return groups.select("doc_id", "n_shingles", "component_id", kept)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document by its letters, learned from four fifths of them."""
    found = identify_language(read_table(spark, folder, "documents"), train=_fold(5) != 0)
    return found.select("doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(read_table(spark, folder, "documents"), tokenizer, length=1024)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def rule_judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document and whether fixed limits and learned rules let it pass."""
    checkpoint_root(spark)
    stats = text_statistics(read_table(spark, folder, "documents"), "doc_id").checkpoint()
    judged = judge_documents(stats, read_table(spark, folder, "labels"), MEASURES)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("passes")).alias("kept"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of each document, learned from the labels of four fifths of them."""
    checkpoint_root(spark)
    stats = text_statistics(read_table(spark, folder, "documents"), "doc_id").checkpoint()
    lessons = stats.where(_fold(5) != 0).join(read_table(spark, folder, "labels").select("doc_id", "quality"), "doc_id")
    scored = stats.withColumn("score", learn_score(lessons, MEASURES))
    held_out = F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out")
    return scored.select("doc_id", held_out, "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def training_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation with its roles in legal order, rendered turn by turn."""
    return format_conversations(read_table(spark, folder, "conversations"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items, also reworded."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the address of each page lets it in, and by which rule."""
    rules = [host_rule(name, verdict) for name, verdict in SITE_RULES.items()]
    rules += [word_rule(x, "allow" if kind == "harmless" else "block") for kind, words in HOST_WORDS.items() for x in words]
    return judge_urls(read_table(spark, folder, "pages"), rules).select("page_id", "host", "path", "rule", "verdict", "word")


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters (short, repetitive, shouting, symbols, copies) remove per language, in every order of them."""
    words = F.array_remove(F.split("text", SPACES), "")
    conditions = {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.length(F.regexp_replace("text", "[^A-Z]+", "")) > 3 * F.length("text"),
        "D": F.col("text").rlike(r"[#$%&*|]"),
    }
    tables = (read_table(spark, folder, x) for x in ("documents", "labels"))
    return audit_filters(*tables, conditions, part=F.coalesce("lang", F.lit("")), copies="E")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data: counts and digest of plain identifiers, and all spans, disguised ones too."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    plain = F.filter("spans", lambda x: ~x["disguised"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: ~x["disguised"] & (x["kind"] == kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, KINDS), F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
