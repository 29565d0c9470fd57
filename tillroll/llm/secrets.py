"""Secrets in texts: fixed patterns, and random-looking strings by two Markov models.

The fixed patterns find assigned passwords and tokens, cloud access keys and
long hexadecimal strings. Any other long string is scored by two character
models, one of random strings and one of ordinary words and identifiers: each
pair of neighbouring characters adds the logarithm of how much likelier it is in
the first than in the second. Both models are trained from labelled samples.
All work on texts is done by built-in functions.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kind, pattern, group whose length counts, least length of that group; spans with equal starts come in this order.
PATTERNS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
#: Characters of the models; strings of these are candidates.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_-"
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
_SPAN = "struct<start:int,end:int,value:string>"
#: Matches gathered at a time.
BLOCK = 100


def find_spans(text: Column, pattern: str, group: int = 0, least_length: int = 0) -> Column:
    """All matches, from left to right, as an array of start, end and value (the given group), in characters.

    Splitting at the pattern gives the text between the matches, and so their
    places. Growing an array copies it, so matches are gathered in short blocks.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    none = F.array().cast(f"array<{_SPAN}>")

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["found"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def block(parts: Column):
        def add(done: Column, first: Column) -> Column:
            own = F.aggregate(F.slice(parts, first, BLOCK), F.struct(done["at"].alias("at"), none.alias("spans")), step)
            return F.transform(F.array(own), lambda own: F.struct(
                own["at"].alias("at"), F.concat(done["blocks"], F.array(own["spans"])).alias("blocks")))[0]
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{_SPAN}>>").alias("blocks"))
        return F.aggregate(F.sequence(F.lit(1), F.size(parts), F.lit(BLOCK)), start, add, lambda done: F.flatten(done["blocks"]))

    # A variable holds the parts, so that the text is searched once.
    spans = F.transform(F.array(parts), block)[0]
    return F.when(text.rlike(pattern), F.filter(spans, lambda s: F.length(s["value"]) >= least_length)).otherwise(none)


def labelled_samples(documents: DataFrame, most_documents: int = 2000) -> DataFrame:
    """Samples for training: text and is_random.

    Ordinary samples are the distinct words and identifiers of eight characters
    or more in the ``most_documents`` documents with the smallest hash of their
    id, as they are, in capitals, and joined with capital letters. Random samples
    are digests of those words, in base 64 and hexadecimal, as keys and tokens
    are written.
    """
    ids = (documents.where("doc_id is not null").select("doc_id").distinct()
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_documents))
    texts = documents.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
    words = texts.select(F.explode(F.regexp_extract_all("text", F.lit(r"[A-Za-z0-9_-]{8,}"), F.lit(0))).alias("text")).distinct()
    digest = F.sha2("text", 256)
    random = F.explode(F.array(F.regexp_replace(F.base64(F.unhex(digest)), "=", ""), digest))
    ordinary = F.explode(F.array("text", F.upper("text"), F.concat(F.initcap("text"), F.initcap("text"))))
    return (words.where("length(text) < 32").select(ordinary.alias("text"), F.lit(False).alias("is_random"))
            .unionAll(words.select(random.alias("text"), F.lit(True).alias("is_random"))))


def train(samples: DataFrame) -> list[float]:
    """The log-likelihood ratio of each pair of characters of ALPHABET, random against ordinary, row by row."""
    pairs = (samples.where("length(text) > 1")
             .select("is_random", "text", F.explode(F.expr("sequence(1, length(text) - 1)")).alias("at"))
             .groupBy("is_random", F.expr("substring(text, at, 2)").alias("pair")).count())
    seen = {True: Counter(), False: Counter()}
    for row in pairs.where(F.col("pair").rlike("^[A-Za-z0-9+/_-]{2}$")).collect():  # at most the square of the alphabet
        seen[row.is_random][row.pair] = row["count"]
    chance = {}
    for kind, counts in seen.items():
        firsts = defaultdict(int)
        for pair, n in counts.items():
            firsts[pair[0]] += n
        chance[kind] = {a + b: (counts[a + b] + 0.5) / (firsts[a] + 0.5 * len(ALPHABET)) for a in ALPHABET for b in ALPHABET}
    return [math.log(chance[True][a + b] / chance[False][a + b]) for a in ALPHABET for b in ALPHABET]


def likelihood_ratio(text: Column, model: list[float]) -> Column:
    """How much likelier a string of ALPHABET is as a random one, as a logarithm."""
    weights = F.split(F.lit(",".join(f"{x:.4f}" for x in model)), ",").cast("array<double>")
    place = lambda at: F.instr(F.lit(ALPHABET), F.substring(text, at, 1))
    return F.aggregate(F.sequence(F.lit(1), F.length(text) - 1), F.lit(0.0),
                       lambda total, at: total + F.element_at(weights, (place(at) - 1) * len(ALPHABET) + place(at + 1)))


def find_secrets(documents: DataFrame, model: list[float], least_ratio: float = 14.0) -> DataFrame:
    """doc_id and spans (array of start, kind_no, kind, end) of the secrets in every row of ``documents``.

    Spans are sorted by start, then by kind in the order of PATTERNS; positions
    count characters, ends exclusive. Strings that are ``exp(least_ratio)`` times
    likelier as random ones are of kind ``random``, where they don't overlap a
    match of a fixed pattern. A null text has no spans. Repeated rows are searched each.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    named = lambda spans, number, kind: F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(number).alias("kind_no"), F.lit(kind).alias("kind"), s["end"].alias("end")))
    fixed = F.concat(*(named(find_spans(F.col("text"), pattern, group, least), i, kind)
                       for i, (kind, pattern, group, least) in enumerate(PATTERNS)))
    found = texts.select("doc_id", fixed.alias("fixed"), find_spans(F.col("text"), CANDIDATE).alias("candidates"))
    free = lambda s: ~F.exists("fixed", lambda f: (f["start"] < s["end"]) & (s["start"] < f["end"]))
    random = F.filter(F.filter("candidates", lambda s: likelihood_ratio(s["value"], model) >= least_ratio), free)
    return found.select("doc_id", F.array_sort(F.concat("fixed", named(random, len(PATTERNS), "random"))).alias("spans"))


def secret_report(spark: SparkSession, location: str) -> DataFrame:
    """Counts, places and a digest of the secrets in every document of a folder of tables."""
    documents = spark.read.parquet(f"{location}/documents.parquet")
    found = find_secrets(documents, train(labelled_samples(documents)))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind, *_ in PATTERNS),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed("spans").alias("spans"))
