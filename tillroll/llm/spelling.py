"""Spelling variants: words that one edit turns into each other, and the usual form of each.

Comparing all words with all others is out of the question, so words meet by
chunks that stand at known places. One word is cut into two disjoint chunks. An
edit falls into one of them and leaves the other whole, so a near word has that
other chunk at the same place or one place further on. Near words therefore
offer their grams at all places where a chunk of a word as long, or one letter
shorter, may stand. Frequent chunks, such as common endings, would still gather
too many words; so what the edit leaves of the other chunk, which is one of its
own two parts, belongs to the join key as well. Pairs that meet are compared
letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .line_dedup import LOWER, UPPER
from .scratch import materialise

LETTERS = r"[A-Za-zÀ-ÿ]"


def words(documents: DataFrame, least_chars: int = 5) -> DataFrame:
    """doc_id and word, one row for each run of ``least_chars`` Latin letters or more, A-Z in lower case.

    Runs are as long as possible. A null text has no words; repeated rows count each.
    """
    run = F.col("run")
    plain = F.length(run) == F.octet_length(run)
    return (documents.select("doc_id", F.explode(F.regexp_extract_all(
                "text", F.lit(f"{LETTERS}{{{least_chars},}}"), F.lit(0))).alias("run"))
            .select("doc_id", F.when(plain, F.lower(run)).otherwise(F.translate(run, UPPER, LOWER)).alias("word")))


def count_words(occurrences: DataFrame, least_chars: int = 5, least_count: int = 3) -> DataFrame:
    """word and n for the words of ``occurrences`` that are long and frequent enough."""
    return (occurrences.where(F.length("word") >= least_chars).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= least_count))


def _keys(word: Column, size: Column, longer: int) -> list[Column]:
    """Join keys of a word against words of ``size`` letters, where this one has ``longer`` letters more (0 or 1).

    A word of ``size`` letters has four parts, two to each chunk. Key i has the
    letters outside part i: those before it at their place, those after it
    moved on by ``longer``.
    """
    half = F.floor(size / 2).cast("int")
    ends = [F.lit(0), F.floor(half / 2).cast("int"), half, (half + F.floor((size - half) / 2)).cast("int"), size]
    return [F.xxhash64(F.lit(i), size, F.substring(word, F.lit(1), begin),
                       F.substring(word, end + F.lit(1 + longer), size - end))
            for i, (begin, end) in enumerate(zip(ends, ends[1:]))]


def near_pairs(counts: DataFrame) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced letter: a, n_a, b, n_b, each pair once.

    ``counts`` has distinct words of two letters or more, and n.
    """
    size = F.length("word")
    chunks = counts.select(F.col("word").alias("a"), F.col("n").alias("n_a"),
                           F.explode(F.array(_keys(F.col("word"), size, 0))).alias("key"))
    grams = counts.select(F.col("word").alias("b"), F.col("n").alias("n_b"), F.explode(F.array(
        _keys(F.col("word"), size, 0) + _keys(F.col("word"), size - 1, 1))).alias("key"))
    in_order = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    # A replaced letter lies in one part, so such a pair meets once; a doubled letter may be in several.
    return (chunks.join(grams, "key").where(in_order & (F.levenshtein("a", "b", 1) == 1))
            .select("a", "n_a", "b", "n_b").distinct())


def variants(counts: DataFrame) -> DataFrame:
    """The usual form of every word of ``counts``: word, form, root, n, n_near, form_n.

    ``form`` is the most frequent near word, the first in code-point order among
    equals, if it is at least twice as frequent as the word; else null. ``root``
    is the last word reached from form to form, or the word itself. ``n_near``
    counts near words. An empty table gives an empty one.
    """
    counts = materialise(counts)
    pairs = materialise(near_pairs(counts))
    # The least of (-n, word) is the most frequent word, and among equals the first.
    near = lambda word, other, n: F.struct((-F.col(n)).alias("less_n"), F.col(other).alias("form")).alias("near")
    best = (pairs.select(F.col("a").alias("word"), near("a", "b", "n_b"))
            .unionAll(pairs.select(F.col("b").alias("word"), near("b", "a", "n_a")))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min("near").alias("near")))
    usual = -F.col("near.less_n") >= 2 * F.col("n")
    found = materialise(counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("near.form")).alias("form"), F.when(usual, -F.col("near.less_n")).alias("form_n")))
    roots = _last_forms(found.where("form is not null").select("word", "form"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _last_forms(forms: DataFrame) -> DataFrame:
    """word and root, the end of each chain of forms.

    Frequencies double at each step, so chains are short and have no circles. Each
    pass doubles the distance covered.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialise(roots.join(further, "root", "left")
                            .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")
