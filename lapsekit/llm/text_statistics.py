"""Statistics of a text that tell prose from junk, as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space; everything else belongs to a word.
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

#: The quality measures that rules and models may use; each is defined for every text.
MEASURES = (
    "n_words", "mean_word_chars", "symbols_per_word", "exclamations_per_word", "capital_share",
    "dup_line_share", "repeat_word_share", "words_per_line",
)


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once, though a lambda inside may read it for each element."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(windows: Column, place_bits: Column) -> Column:
    """How many words lie in a 3-word window that occurs twice, given the hash of each window in order.

    `place_bits` is a column with the bits that it takes to number the windows.
    """

    def covered(ordered: Column, place_bits: Column) -> Column:
        def key(x: Column) -> Column:
            return F.call_function("shiftright", x, place_bits)

        def again(x: Column, i: Column) -> Column:
            return (key(F.get(ordered, i - 1)) == key(x)) | (key(F.get(ordered, i + 1)) == key(x))

        places = F.sort_array(F.transform(F.filter(ordered, again), lambda x: x - F.call_function("shiftleft", key(x), place_bits)))
        start = F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("n"))
        total = F.aggregate(
            places, start, lambda sofar, at: F.struct(at.alias("last"), (sofar["n"] + F.least(F.lit(3), at - sofar["last"])).alias("n"))
        )
        return total["n"]

    # Each window's place takes the lowest bits of its hash, so that plain numbers are sorted.
    numbered = F.transform(
        windows, lambda x, i: F.call_function("shiftleft", F.call_function("shiftright", x, place_bits), place_bits).bitwiseOR(i.cast("long"))
    )
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
        with_value(F.sort_array(numbered), lambda x: covered(x, place_bits))
    )


def text_statistics(docs: DataFrame, *carry: str) -> DataFrame:
    """Counts and measures of every text, beside the columns named in `carry`.

    Counts (long): n_words, word_chars (code points in words), n_symbols (characters of `SYMBOLS`),
    n_dup_lines (lines with a word that equal an earlier line), n_repeat_words (words in 3-word
    windows found at least twice). Measures (double): see `MEASURES`; 0 where a text has no words.
    A null text is empty. Windows are told apart by a hash.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        *carry,
        F.array_remove(F.split(text, SPACES), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.regexp_replace(text, f"[^!A-Z{SYMBOLS}]+", "").alias("marks"),
    )
    hashed = split.withColumn("hashes", F.transform("words", lambda x: F.xxhash64(x)))
    windowed = hashed.withColumn(
        "windows",
        F.transform(F.slice("hashes", 1, F.greatest(F.size("hashes") - 2, F.lit(0))), lambda x, i: F.xxhash64(x, F.get("hashes", i + 1), F.get("hashes", i + 2))),
    )
    windowed = windowed.withColumn("place_bits", F.length(F.bin(F.size("windows"))))
    counted = windowed.select(
        *carry,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("marks", "[!A-Z]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("windows"), F.col("place_bits")).cast("long").alias("n_repeat_words"),
        F.length(F.regexp_replace("marks", "[^!]+", "")).alias("exclamations"),
        F.length(F.regexp_replace("marks", "[^A-Z]+", "")).alias("capitals"),
        F.size("lines").alias("n_lines"),
    )

    def per(count: str, of: str) -> Column:
        return F.when(F.col(of) > 0, F.col(count) / F.col(of)).otherwise(0.0)

    # As a generated row, the measures are computed once, also where a filter reads them many times.
    found = F.struct(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        per("word_chars", "n_words").alias("mean_word_chars"), per("n_symbols", "n_words").alias("symbols_per_word"),
        per("exclamations", "n_words").alias("exclamations_per_word"), per("capitals", "word_chars").alias("capital_share"),
        per("n_dup_lines", "n_lines").alias("dup_line_share"), per("n_repeat_words", "n_words").alias("repeat_word_share"),
        per("n_words", "n_lines").alias("words_per_line"),
    )
    return counted.select(*carry, F.inline(F.array(found)))
