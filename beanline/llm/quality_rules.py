"""Text quality rules: a table of thresholds compiled into Spark columns.

All measures come from built-in functions over one list of the text's words, inside a single
projection: no shuffle, no user functions, and a row needs only its own text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beanline.llm.words import WORD, computed_once

SYMBOLS = "[#*$%&|<>]+"
# Frequent function words of English, German, French and Spanish.
STOP_WORDS = ("the", "of", "and", "to", "in", "is", "that", "for", "it", "with", "was", "on", "by",
              "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "nicht", "ein",
              "le", "la", "les", "des", "et", "un", "une", "du", "que", "est",
              "el", "los", "las", "de", "y", "en", "por", "para", "se", "no")

# measure: (least, most). A text is kept when every measure lies within its bounds.
THRESHOLDS: dict[str, tuple[float | None, float | None]] = {
    "n_words": (50, None),
    "mean_word_length": (2, 14),
    "symbol_ratio": (None, 0.1),  # symbols per word
    "stop_word_ratio": (0.02, None),
    "duplicate_line_ratio": (None, 0.5),
}

_POSITION_BITS = 26  # more words than a text of the largest size can hold


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of three words which occurs at least twice in the list.

    Most texts repeat no window, which a count of the distinct hashes tells. In the others, windows
    are sorted by hash, with their position in the low bits, so equal ones become neighbours: linear
    memory and no pairs, also for a text that repeats one line throughout."""
    places = (1 << _POSITION_BITS) - 1
    at = lambda packed: packed.bitwiseAND(F.lit(places)).cast("int")

    def count(hashes: Column) -> Column:
        packed = F.transform(hashes, lambda h, i: h.bitwiseAND(F.lit(~places)).bitwiseOR(i.cast("bigint")))
        same = lambda s, k, h: F.coalesce(F.get(hashes, at(F.get(s, k))) == h, F.lit(False))
        repeated = lambda s: F.filter(F.transform(s, lambda p, k: F.when(
            computed_once(F.get(hashes, at(p)), lambda h: same(s, k - 1, h) | same(s, k + 1, h)), at(p))), lambda p: p.isNotNull())
        covered = lambda p: F.aggregate(F.transform(p, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - x, F.lit(3)))),
                                        F.lit(0), lambda total, n: total + n)
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(computed_once(F.sort_array(packed), lambda s: computed_once(F.sort_array(repeated(s)), covered)))

    window = lambda w, i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))
    hashes = lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: window(w, i))
    return F.when(F.size(words) >= 4, computed_once(words, lambda w: computed_once(hashes(w), count))).otherwise(0)


def measure_quality(docs: DataFrame, thresholds: dict[str, tuple[float | None, float | None]] = THRESHOLDS) -> DataFrame:
    """``doc_id``, counts, ratios and verdict of every row of ``docs`` (``doc_id``, ``text``; other
    columns are ignored). A null or empty text has no words, ratios of 0, and is not kept."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    split = docs.select("doc_id", text.alias("_text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("_words"), lines.alias("_lines"))
    stops = F.size(F.filter("_words", lambda w: F.lower(w).isin(*STOP_WORDS)))
    counted = split.select(
        "doc_id", F.size("_words").cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        (F.length("_text") - F.length(F.regexp_replace("_text", SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        repeated_words(F.col("_words")).cast("bigint").alias("n_repeat_words"),
        F.size("_lines").alias("n_lines"), stops.alias("n_stop_words"))
    ratio = lambda part, whole: F.coalesce(F.col(part) / F.nullif(F.col(whole), F.lit(0)), F.lit(0.0))
    measures = {"mean_word_length": ratio("word_chars", "n_words"), "symbol_ratio": ratio("n_symbols", "n_words"),
                "stop_word_ratio": ratio("n_stop_words", "n_words"), "duplicate_line_ratio": ratio("n_dup_lines", "n_lines")}
    verdict = F.lit(True)
    for name, (least, most) in thresholds.items():
        value = measures.get(name, F.col(name))
        verdict = verdict & (value >= least if least is not None else F.lit(True)) & (value <= most if most is not None else F.lit(True))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          failed.alias("base_failed"), (~failed & verdict).alias("kept"),
                          *(m.alias(name) for name, m in measures.items()))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts and verdict of all ``documents``."""
    return measure_quality(spark.read.parquet(f"{base_dir}/documents.parquet"))
