"""Quality rules of documents as one Spark projection.

RULES is a table of measures with the range each must lie in.  It is compiled
into column expressions; no user function runs and nothing is shuffled.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 5
MIN_WORDS, MAX_REPEATED_PERCENT = 10, 20

# Frequent words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for with was be this are on as it by from "
    "der die und das den von mit zu des auf für ist ein nicht sich "
    "le la les de et un une du dans est que pour par "
    "el los en y se las por una su al"
).split()


class Rule(NamedTuple):
    """A document passes if least <= measure <= most (either may be None); a measure without a value passes."""

    measure: str
    least: float | None
    most: float | None


RULES = (
    Rule("word_length", 2, 15),
    Rule("symbols_per_word", None, 0.3),
    Rule("stop_word_share", 0.02, None),
    Rule("repeated_line_share", None, 0.5),
)

MEASURES = {
    "word_length": "word_chars / nullif(n_words, 0)",
    "symbols_per_word": "n_symbols / nullif(n_words, 0)",
    "stop_word_share": "if(n_words < 50, null, n_stop_words / n_words)",
    "repeated_line_share": "n_dup_lines / nullif(n_lines, 0)",
}


def verdict(rules: tuple[Rule, ...] = RULES) -> Column:
    """True where every rule holds."""
    checks = [F.lit(True)]
    for rule in rules:
        value = F.expr(MEASURES[rule.measure])
        checks += [F.coalesce(value >= rule.least, F.lit(True))] if rule.least is not None else []
        checks += [F.coalesce(value <= rule.most, F.lit(True))] if rule.most is not None else []
    return reduce(Column.__and__, checks)


def _repeated_words(windows: Column) -> Column:
    """How many words lie in windows that occur twice or more, from the hashes of all windows of a text."""
    placed = F.array_sort(F.transform(windows, lambda window, place: F.struct(window.alias("window"), place.alias("place"))))

    def repeated(pairs: Column) -> Column:
        beside = lambda x, k: F.coalesce(F.get(pairs, k)["window"] == x["window"], F.lit(False))
        found = F.filter(pairs, lambda x, k: beside(x, k - 1) | beside(x, k + 1))
        places = F.array_sort(F.transform(found, lambda x: x["place"]))
        start = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(places, start, lambda sum_, place: F.struct((sum_["words"] + F.least(F.lit(WINDOW), place - sum_["last"])).alias("words"), place.alias("last")), lambda sum_: sum_["words"])

    return F.element_at(F.transform(F.array(placed), repeated), 1)  # as a lambda's argument the sorted array is made once


def measure(docs: DataFrame, column: str = "text") -> DataFrame:
    """row (all columns of docs) and the counts that the rules use.

    Words are runs without white space, lines are cut at line feeds.  A null
    text counts as empty: it has no words and all its counts are 0.
    """
    text = F.coalesce(F.col(f"row.`{column}`"), F.lit(""))
    filled = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    packed = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"))
    split = packed.select("row", F.array_remove(F.split(text, WHITE_SPACE), "").alias("words"), filled.alias("lines"), F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"))
    words = F.col("words")
    hashes = F.when(
        F.size(words) >= WINDOW,
        F.transform(F.slice(words, F.lit(1), F.size(words) - WINDOW + 1), lambda word, place: F.xxhash64(word, *[F.get(words, place + k) for k in range(1, WINDOW)])),
    )
    counted = split.select(
        "row",
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter(words, lambda word: F.lower(word).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        hashes.alias("windows"),
    )
    some = F.size(F.array_distinct("windows")) < F.size("windows")
    return counted.withColumn("n_repeat_words", F.when(some, _repeated_words(F.col("windows"))).otherwise(0).cast("long")).drop("windows")


def judge(docs: DataFrame, column: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The measures of every document with base_failed (too few words, or too many in repeated windows) and kept."""
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return measure(docs, column).withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & verdict(rules))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """doc_id, the counts, base_failed and kept of every document."""
    judged = judge(docs.select("doc_id", "text"))
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_stop_words", "n_lines")
