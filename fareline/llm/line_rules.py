"""Line-first cleaning: drop lines that are no prose, then documents that lose too much by it."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareline.llm.columns import let, words

SYMBOLS = r"[#*$%&|<>]"
A_WORD = r"[^\x20\x09-\x0D]"
# Full stops and question marks of Chinese and Japanese, Indic scripts, Arabic and Urdu, Armenian, Ethiopic, Burmese,
# Khmer and Tibetan. They stand for nothing else, so they count wherever they are.
OWN_MARKS = "。！？।॥؟۔։።፧။។།"
# Thai and Lao set no mark at a sentence's end and no space between words: a long run of letters is prose.
UNMARKED = r"[\p{IsThai}\p{IsLao}]{20}"
# A word that ends in a sentence mark, perhaps inside quotes or brackets.
SENTENCE_END = (
    r"[\p{L}\p{M}\p{N})\]\"'’”»][.!?:;…][\"'’”»)\]]*(?=[\x20\x09-\x0D]|$)" + f"|[{OWN_MARKS}]|{UNMARKED}"
)
SHOUTED = r"!!(?=[\x20\x09-\x0D]|$)"
NAVIGATION = r"(?i)^\W*(home|menu|log ?in|sign (in|up)|search|next|previous|back to top|share|read more|skip to content)\W*$"
# Phrases of legal and site notices, in lower case.
BOILERPLATE = [
    "all rights reserved",
    "licensed under",
    "privacy policy",
    "terms of use",
    "terms of service",
    "terms and conditions",
    "uses cookies",
    "enable javascript",
]


def is_prose(line: Column) -> Column:
    """Whether a line passes all rules.

    Punctuation: it has a sentence end of its script, and symbols or shouted words make up at
    most a fifth of its words. Navigation: it is no menu entry and has no row of
    bars between short items. Boilerplate: no legal or site notice.
    """
    n_words = F.regexp_count(line, F.lit(A_WORD + "+"))
    marks = F.regexp_count(line, F.lit(f"{SYMBOLS}+|{SHOUTED}"))
    notice = F.lower(line)
    return (
        line.rlike(SENTENCE_END)
        & (~line.rlike(f"{SYMBOLS}|!!") | (marks * 5 <= n_words))
        & ~line.rlike(NAVIGATION)
        & ~let(notice, lambda text: reduce(or_, (text.contains(phrase) for phrase in BOILERPLATE)))
    )


def repeated_words(found: Column) -> Column:
    """How many words lie in 3-word windows that occur twice or more in the array of words ``found``.

    Each window becomes one number, its hash in the high bits and its place in the
    low ones, so that sorting brings equal windows together.
    """

    def count(w: Column) -> Column:
        hashes = F.transform(
            F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
        )
        return F.when(F.size(w) < 4, F.lit(0).cast("long")).otherwise(let(hashes, in_repeated))

    def in_repeated(hashes: Column) -> Column:
        bits = F.length(F.bin(F.size(hashes)))
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1

        def numbered(hashed: Column, i: Column) -> Column:
            return F.call_function("shiftleft", hashed, bits).bitwiseOR(i.cast("long"))

        def places(ordered: Column) -> Column:
            def twin(x: Column, i: Column) -> Column:
                def high(n: Column) -> Column:
                    return F.call_function("shiftright", n, bits)

                before, after = high(F.get(ordered, i - 1)), high(F.get(ordered, i + 1))
                return F.coalesce(high(x) == before, F.lit(False)) | F.coalesce(high(x) == after, F.lit(False))

            return F.sort_array(F.transform(F.filter(ordered, twin), lambda x: x.bitwiseAND(mask)))

        def covered(at: Column) -> Column:
            # A window covers up to three words, fewer if the next one begins inside it.
            reach = F.transform(at, lambda p, i: F.least(F.coalesce(F.get(at, i + 1) - p, F.lit(3)), F.lit(3)))
            return F.aggregate(reach, F.lit(0).cast("long"), lambda total, n: total + n)

        windows = F.sort_array(F.transform(hashes, numbered))
        none = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(none, F.lit(0).cast("long")).otherwise(let(let(windows, places), covered))

    return let(found, count)


def clean_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the text reduced to its prose lines, and ``chars_before`` and ``chars_after``.

    The two counts leave out white space-only lines and replace columns of these
    names. A null text stays null, with counts of 0.
    """
    lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(A_WORD))
    good = F.filter(F.col("_lines"), is_prose)

    def chars(of: str) -> Column:
        total = F.aggregate(of, F.lit(0).cast("long"), lambda n, line: n + F.length(line))
        return F.coalesce(total, F.lit(0).cast("long"))

    staged = docs.withColumn("_lines", lines).withColumn("_good", good)
    staged = staged.withColumn("chars_before", chars("_lines")).withColumn("chars_after", chars("_good"))
    return staged.withColumn("text", F.array_join("_good", "\n")).drop("_lines", "_good")


def line_report(docs: DataFrame, min_words: int = 50, max_lost: float = 0.5) -> DataFrame:
    """Per document its counts, whether it fails the base rules, and whether it is kept.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in 3-word windows found twice or more).
    ``base_failed``: fewer than ``min_words`` words, or over half of them repeat.
    ``kept``: not failed, and line cleaning takes at most ``max_lost`` of the text.
    A null text counts as empty and fails.
    """
    text = F.coalesce("text", F.lit(""))
    found = words(text)
    full = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(A_WORD))
    cleaned = clean_lines(
        docs.select(
            "doc_id",
            text.alias("text"),
            F.size(found).cast("long").alias("n_words"),
            F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            let(full, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            repeated_words(found).alias("n_repeat_words"),
        )
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    whole = F.col("chars_after") >= (1 - max_lost) * F.col("chars_before")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return cleaned.select("doc_id", *counts, failed.alias("base_failed"), (~failed & whole).alias("kept"))
