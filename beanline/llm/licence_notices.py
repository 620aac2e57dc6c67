"""Licence notices in documents, by the Dice coefficient of word bigrams with known wordings.

A wording is compared with every stretch of a text that has as many words as itself, across sentences
and line breaks, and with every whole sentence. Two sets of ``a`` and ``b`` bigrams reach a coefficient
of ``t`` only if neither is larger than ``(2 - t) / t`` times the other, and so a stretch must share
``t / (2 - t)`` of a wording's bigrams at least. Most texts have fewer of them altogether, and in the
others only stretches that hold so many are compared.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beanline.llm.licence_texts import TEMPLATES
from beanline.llm.words import computed_once

LEAST_DICE = 0.7

_SENTENCE_END = r"\n+|(?<=[.!?;])[\x20\t\r]+"
_BREAK = r"[^\p{L}\p{N}]+"
_WORD_START = r"(?<=[^\p{L}\p{N}])(?=[\p{L}\p{N}])"


def _template_words(text: str) -> list[str]:
    return re.sub(r"[\W_]+", " ", text.lower()).split()


def _words(text: Column) -> Column:
    # The one letter whose small form is two characters, of which the second would end a word.
    return F.filter(F.split(F.lower(F.translate(text, "İ", "i")), _BREAK), lambda w: w != "")


def _bigrams_of(words: Column) -> Column:
    return F.transform(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), lambda w, i: F.concat_ws(" ", w, F.get(words, i + 1)))


def _apart(found: Column) -> Column:
    """Of overlapping stretches the first in order."""
    free = lambda taken, one: ~F.exists(taken, lambda t: (t["first"] <= one["last"]) & (one["first"] <= t["last"]))
    return F.aggregate(found, F.filter(found, lambda _: F.lit(False)), lambda taken, one: F.when(free(taken, one), F.concat(taken, F.array(one))).otherwise(taken))


def find_notices(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, least: float = LEAST_DICE) -> DataFrame:
    """One row per licence notice found: ``doc_id``, ``sentence`` (number of the sentence in which it
    starts, from 0), ``notice`` (from the first to the last words shared with the template), ``licence``
    and ``dice``. Of overlapping notices the nearest to its template counts, at equal coefficients the
    longest, then the first by name. ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Null, empty and wordless texts hold no notice; repeated rows are reported each."""
    known, vocabulary = [], set()
    for name, text in sorted(templates):
        words = _template_words(text)
        bigrams = sorted({f"{a} {b}" for a, b in zip(words, words[1:])})
        vocabulary.update(bigrams)
        known.append(F.struct(F.lit(name).alias("licence"), F.split(F.lit("|".join(bigrams)), r"\|").alias("bigrams"), F.lit(len(bigrams)).alias("n"),
                              F.lit(len(words) - 1).alias("width"), F.lit(math.ceil(len(bigrams) * least / (2 - least))).alias("need")))
    vocabulary = sorted(vocabulary)

    def possible(shared: Column) -> Column:
        return F.filter(F.array(*known), lambda t: (t["need"] <= F.size(shared)) & (F.size(F.array_intersect(shared, t["bigrams"])) >= t["need"]))

    def stretches(t: Column, own: Column, sentences: Column, n: Column) -> Column:
        """``start`` and ``size``, in bigrams, of what may be near template ``t``; ``own`` are the bigrams it shares."""
        ahead = lambda i: F.get(own, i + t["need"] - 1)
        windows = F.filter(own, lambda b, i: ahead(i)["start"] - b["start"] < t["width"])
        whole = F.filter(own, lambda b, i: (ahead(i)["sentence"] == b["sentence"])
                         & (F.size(F.get(sentences, b["sentence"])) - 1 <= t["width"] * (2 - least) / least))
        return F.array_distinct(F.concat(
            F.transform(windows, lambda b: F.struct(F.greatest(F.least(b["start"], n - t["width"]), F.lit(0)).alias("start"), F.least(t["width"], n).alias("size"))),
            F.transform(whole, lambda b: F.struct((b["start"] - b["at"]).alias("start"), (F.size(F.get(sentences, b["sentence"])) - 1).alias("size")))))

    def near(t: Column, own: Column, bigrams: Column, sentences: Column) -> Column:
        def score(s: Column) -> Column:
            dice = computed_once(F.array_distinct(F.slice(bigrams, s["start"] + 1, s["size"])),
                                 lambda found: 2.0 * F.size(F.array_intersect(found, t["bigrams"])) / (F.size(found) + t["n"]))
            return F.struct(dice.alias("dice"), s["start"].alias("start"), (s["start"] + s["size"]).alias("end"))

        def result(s: Column) -> Column:
            inside = F.filter(own, lambda b: (b["start"] >= s["start"]) & (b["start"] < s["end"]))
            return computed_once(inside, lambda b: F.struct(
                (-s["dice"]).alias("order"), (-F.size(b)).alias("shared"), t["licence"].alias("licence"), F.get(b, F.lit(0))["start"].alias("first"),
                (F.element_at(b, -1)["start"] + 1).alias("last"), F.get(b, F.lit(0))["sentence"].alias("sentence")))

        scores = F.transform(stretches(t, own, sentences, F.size(bigrams)), score)
        return F.transform(F.filter(scores, lambda s: s["dice"] >= least), result)

    def notices(sentences: Column) -> Column:
        places = F.flatten(F.transform(sentences, lambda words, k: F.transform(words, lambda _, i: F.struct(k.alias("sentence"), i.alias("at")))))

        def compare(bigrams: Column) -> Column:
            numbered = F.transform(bigrams, lambda b, i: F.struct(b.alias("bigram"), i.alias("start")))
            marked = computed_once(places, lambda at: F.transform(
                F.filter(numbered, lambda b: b["bigram"].isin(*vocabulary)),
                lambda b: F.struct(b["bigram"].alias("bigram"), b["start"].alias("start"), F.get(at, b["start"])["sentence"].alias("sentence"), F.get(at, b["start"])["at"].alias("at"))))
            return computed_once(marked, lambda all_: F.flatten(F.transform("templates", lambda t: computed_once(
                F.filter(all_, lambda b: F.array_contains(t["bigrams"], b["bigram"])), lambda own: near(t, own, bigrams, sentences)))))

        return computed_once(computed_once(F.flatten(sentences), _bigrams_of), compare)

    shared = computed_once(_words(F.col("text")), lambda words: F.array_distinct(F.filter(_bigrams_of(words), lambda b: b.isin(*vocabulary))))
    # Exploding keeps each result from being computed again in the filter after it.
    once = lambda value: F.explode_outer(F.filter(F.array(value), lambda v: F.size(v) > 0))
    texts = docs.select("doc_id", "text", once(computed_once(shared, possible)).alias("templates")).where("templates IS NOT NULL")
    found = computed_once(F.transform(F.split("text", _SENTENCE_END), _words), notices)
    found = texts.select("doc_id", "text", once(computed_once(F.array_sort(found), _apart)).alias("found")).where("found IS NOT NULL")
    pieces = F.filter(F.split("text", _WORD_START), lambda p: p.rlike(r"[\p{L}\p{N}]"))
    notice = lambda all_: F.transform("found", lambda f: F.struct(
        f["sentence"].alias("sentence"), F.regexp_replace(F.array_join(F.slice(all_, f["first"] + 1, f["last"] - f["first"] + 1), ""), r"\s+$", "").alias("notice"),
        f["licence"].alias("licence"), (-f["order"]).alias("dice")))
    return found.select("doc_id", F.inline(computed_once(pieces, notice)))


def licence_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """All licence notices in ``documents``."""
    return find_notices(spark.read.parquet(f"{base_dir}/documents.parquet"))
