"""Quality rules as a short-circuit cascade, ordered by what each rule rejects for its cost.

Each rule is a Boolean expression that is true for texts to reject.  The order is learned on a
sample: every rule is timed and its share of rejected texts counted, and the rule that rejects
most per second comes first.  A text leaves the cascade at the first rule that rejects it, so
costly rules run only on what cheap ones let through.  The order never changes which texts are
kept, only how much work that takes.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beamtable.llm.text import SPACE, words

#: Texts on which the cost and the share of rejections of each rule are estimated.
SAMPLE_ROWS = 2_000
SYMBOLS = "#*$%&|<>"


def _size(array: Column) -> Column:
    return F.size(array).cast("bigint")


def _window_hashes(text_words: Column) -> Column:
    """One hash per window of three words, in text order."""
    return F.transform(
        F.slice(text_words, 1, F.greatest(F.size(text_words) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(text_words, i + 1), F.get(text_words, i + 2)),
    )


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add counts that describe each text; NULL counts as empty.

    ``n_words`` words, ``word_chars`` code points in them, ``n_symbols`` characters of ``SYMBOLS``,
    ``n_dup_lines`` lines with a word that equal an earlier line, ``n_lines`` lines with a word,
    and ``n_repeat_words`` words in three-word windows that occur at least twice in the text, the
    first occurrence included.  Existing columns of these names are replaced.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    df = docs.withColumns(
        {
            "__words": words(value),
            "__lines": F.filter(F.split(value, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
            "word_chars": F.length(F.regexp_replace(value, SPACE, "")).cast("bigint"),
            "n_symbols": F.length(F.regexp_replace(value, "[^#*$%&|<>]+", "")).cast("bigint"),
        }
    )
    df = df.withColumns({"__windows": _window_hashes(F.col("__words")), "n_words": _size(F.col("__words"))})
    # Sorted by hash, equal windows stand side by side; texts that repeat none skip the sort.
    repeats = F.size(F.array_distinct("__windows")) < F.size("__windows")
    by_hash = F.array_sort(F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.withColumn("__sorted", F.when(repeats, by_hash))
    df = df.withColumn(
        "__starts",
        F.array_sort(
            F.transform(
                F.filter(
                    "__sorted",
                    lambda w, k: (w["h"] == F.get("__sorted", k + 1)["h"])
                    | ((k > 0) & (w["h"] == F.get("__sorted", F.greatest(k - 1, F.lit(0)))["h"])),
                ),
                lambda w: w["i"],
            )
        ),
    )
    covered = F.aggregate(
        F.transform("__starts", lambda at, k: F.least(F.lit(3), F.coalesce(F.get("__starts", k + 1) - at, F.lit(3)))),
        F.lit(0).cast("bigint"),
        lambda total, n: total + n,
    )
    return df.withColumns(
        {
            "n_lines": _size(F.col("__lines")),
            "n_dup_lines": _size(F.col("__lines")) - _size(F.array_distinct("__lines")),
            "n_repeat_words": F.coalesce(covered, F.lit(0).cast("bigint")),
        }
    ).drop("__words", "__lines", "__windows", "__sorted", "__starts")


def _most_frequent(text_words: Column) -> Column:
    """How often the most frequent word occurs; 0 without words."""
    # Sorted by hash, equal words stand side by side.
    return F.aggregate(
        F.sort_array(F.transform(text_words, lambda w: F.xxhash64(w))),
        F.struct(F.lit(0).cast("bigint").alias("word"), F.lit(0).alias("run"), F.lit(0).alias("most")),
        lambda s, h: F.struct(
            h.alias("word"), F.when(h == s["word"], s["run"] + 1).otherwise(1).alias("run"),
            F.greatest(s["most"], F.when(h == s["word"], s["run"] + 1).otherwise(1)).alias("most"),
        ),
        lambda s: s["most"],
    )


def default_rules(text: str = "text") -> dict[str, Column]:
    """Rejecting rules over a text and its measures, by name.

    Vowel signs and other marks count as letters, as many scripts write vowels with them.
    """
    n = F.col("n_words")
    value = F.coalesce(F.col(text), F.lit(""))
    return {
        "too_few_words": n < 50,
        "repeated_passages": F.col("n_repeat_words") * 100 > n * 50,
        "word_length": (F.col("word_chars") < n * 2) | (F.col("word_chars") > n * 15),
        "symbols": F.col("n_symbols") * 10 > n * 3,
        "repeated_lines": (F.col("n_dup_lines") >= 3) & (F.col("n_dup_lines") * 10 > F.col("n_lines") * 3),
        "few_letters": F.length(F.regexp_replace(value, r"[^\p{L}\p{M}]+", "")) * 2 < F.length(value),
        "one_word_dominates": _most_frequent(words(F.lower(value))) * 10 > n * 3,
    }


def order_rules(docs: DataFrame, text: str, rules: dict[str, Column], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of ``rules`` by rejected rows per second on a sample of about ``sample_rows``, best first.

    An empty table leaves the rules in their given order.
    """
    total = docs.count()
    if not total:
        return list(rules)
    sample = text_measures(docs.sample(min(1.0, sample_rows / total), seed=7), text).persist()
    try:
        sample.count()
        worth = {}
        for name, rejects in rules.items():
            began = time.perf_counter()
            rejected = sample.agg(F.count_if(rejects)).first()[0]
            worth[name] = rejected / (time.perf_counter() - began)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda name: -worth[name])


def cascade(rules: dict[str, Column], order: list[str]) -> Column:
    """The first rule in ``order`` that rejects a row, or NULL; later rules aren't evaluated."""
    verdict = F.when(F.lit(False), F.lit(None).cast("string"))
    for name in order:
        verdict = verdict.when(rules[name], F.lit(name))
    return verdict


def apply_quality_rules(docs: DataFrame, text: str = "text", rules: dict[str, Column] | None = None) -> DataFrame:
    """Add the measures of :func:`text_measures`, ``rejected_by`` and ``kept``.

    ``rejected_by`` names the rule that rejected the text (with several, the one that the learned
    order puts first) and is NULL for kept texts.  NULL and empty texts are rejected.
    """
    rules = rules or default_rules(text)
    order = order_rules(docs, text, rules)
    return text_measures(docs, text).withColumn("rejected_by", cascade(rules, order)).withColumn("kept", F.col("rejected_by").isNull())
