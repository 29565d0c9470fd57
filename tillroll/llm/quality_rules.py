"""Quality rules: fixed word statistics, then the share of content lines.

A linear-chain conditional random field labels every line of a text as content
or boilerplate, from counts of its characters and from the labels of its
neighbours. Viterbi decoding finds the best labelling of the whole text, and
the share of words in content lines decides whether the document stays.

The field is trained by gradient ascent on its conditional likelihood, over a
bounded sample of labelled documents whose lines take the document's label.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .textbatch import IS_SPACE, TextBatch, map_texts, mix, pieces

SYMBOLS = b"#*$%&|<>"
#: Characters counted per line, each per word of the line and at most 1: symbols, column marks, exclamation marks,
#: digits, punctuation, code.
COUNTED = (SYMBOLS, b"|\t", b"!", b"0123456789", b".?,;:", b"{}[]=/\\_@")
FEATURES = len(COUNTED) + 5

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "content_share double, base_failed boolean, kept boolean")


def _lookup(chars: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(chars))


_COUNTED = [_lookup(chars) for chars in COUNTED]
_SYMBOLS = _lookup(SYMBOLS)
_UPPER, _LETTER = _lookup(bytes(range(65, 91))), _lookup(bytes([*range(65, 91), *range(97, 123)]))


class Lines:
    """The lines of a batch: features, words per line, and each text's first line."""

    def __init__(self, batch: TextBatch):
        data = batch.data
        feeds = np.flatnonzero(data == 10)  # each text ends with a line feed of its own
        begins = np.concatenate(([0], feeds[:-1] + 1))
        self.first = np.searchsorted(begins, batch.text_starts)
        self.words = np.diff(np.searchsorted(batch.starts, np.append(begins, len(data))))
        size = np.maximum(self.words, 1)
        count = lambda table: np.add.reduceat(table[data], begins, dtype=np.int64)
        letters = count(_LETTER)
        self.repeats = self._repeats(batch, begins, feeds)
        self.features = np.column_stack([
            *(np.minimum(count(table) / size, 1) for table in _COUNTED),
            count(_UPPER) / np.maximum(letters, 1), letters / (feeds - begins + 1),
            np.log1p(self.words) / 4, self.repeats, np.ones(len(begins))]).astype(np.float32)

    def _repeats(self, batch: TextBatch, begins: np.ndarray, feeds: np.ndarray) -> np.ndarray:
        """Whether a line with a word equals an earlier line of its text."""
        out = np.zeros(len(begins), bool)
        for a, b in zip(self.first[:-1], self.first[1:]):
            if b - a > 1:
                seen = set()
                for i in range(a, b):
                    line = batch.raw[begins[i]:feeds[i]]
                    if self.words[i] and line in seen:
                        out[i] = True
                    seen.add(line)
        return out


@dataclass(frozen=True)
class LineField:
    """A trained field over two labels, boilerplate (0) and content (1).

    ``weights`` score content against boilerplate from a line's features;
    ``moves[a][b]`` scores label ``b`` after label ``a``.
    """

    weights: tuple[float, ...]
    moves: tuple[tuple[float, float], tuple[float, float]]

    def best_labels(self, scores: list[float]) -> list[int]:
        """Viterbi decoding of one text from the content scores of its lines; a tie goes to content."""
        (m00, m01), (m10, m11) = self.moves
        junk = content = 0.0
        back = []
        for score in scores:
            to_junk, to_content = m10 + content >= m00 + junk, m11 + content >= m01 + junk
            junk, content = (m10 + content if to_junk else m00 + junk), \
                (m11 + content if to_content else m01 + junk) + score
            back.append((to_junk, to_content))
        label, out = int(content >= junk), []
        for came in reversed(back):
            out.append(label)
            label = int(came[label])
        return out[::-1]


#: Every line is content: used where there are no labels to learn from.
ALL_CONTENT = LineField((0.0,) * (FEATURES - 1) + (1.0,), ((0.0, 0.0), (0.0, 0.0)))


def _log_sum(a: float, b: float) -> float:
    high, low = (a, b) if a > b else (b, a)
    return high + math.log1p(math.exp(low - high))


def fit_field(texts: list[tuple[np.ndarray, int]], steps: int = 80, rate: float = 0.5,
              penalty: float = 0.01) -> LineField:
    """Train on texts given as (features of the lines, label of all lines).

    Each step adds the gradient of the mean log-likelihood: features and moves as
    labelled, less their expectation under the field by forward-backward sums.
    Both labels weigh the same, however many texts carry them.
    """
    labels = {label for _, label in texts}
    if labels != {0, 1}:
        return ALL_CONTENT
    share = {k: sum(label == k for _, label in texts) for k in labels}
    weights, moves = np.zeros(FEATURES), np.zeros((2, 2))
    pace_w, pace_m = np.full(FEATURES, 1e-6), np.full((2, 2), 1e-6)
    for _ in range(steps):
        up_w, up_m = -penalty * weights, -penalty * moves
        (m00, m01), (m10, m11) = moves.tolist()
        for features, label in texts:
            scores = (features @ weights).tolist()
            forward, a, b = [], 0.0, scores[0]
            forward.append((a, b))
            for s in scores[1:]:
                a, b = _log_sum(a + m00, b + m10), _log_sum(a + m01, b + m11) + s
                forward.append((a, b))
            whole = _log_sum(a, b)
            chance = np.empty(len(scores))
            pairs = np.zeros((2, 2))
            a = b = 0.0
            for i in range(len(scores) - 1, -1, -1):
                fa, fb = forward[i]
                chance[i] = math.exp(fb + b - whole)
                if i:
                    pa_, pb_ = forward[i - 1]
                    s = scores[i]
                    pairs += np.exp([[pa_ + m00 + a - whole, pa_ + m01 + s + b - whole],
                                     [pb_ + m10 + a - whole, pb_ + m11 + s + b - whole]])
                    a, b = _log_sum(m00 + a, m01 + s + b), _log_sum(m10 + a, m11 + s + b)
            weigh = 0.5 / share[label] / len(scores)
            up_w = up_w + weigh * ((label - chance) @ features)
            pairs = -pairs
            pairs[label, label] += len(scores) - 1
            up_m = up_m + weigh * pairs
        pace_w, pace_m = pace_w + up_w ** 2, pace_m + up_m ** 2
        weights, moves = weights + rate * up_w / np.sqrt(pace_w), moves + rate * up_m / np.sqrt(pace_m)
    return LineField(tuple(weights.tolist()), tuple(map(tuple, moves.tolist())))


def _line_features(most_lines: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in pieces(batches, "text"):
            lines = Lines(TextBatch(texts))
            rows = [lines.features[a:min(b, a + most_lines)].tobytes() for a, b in zip(lines.first[:-1], lines.first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(rows, pa.binary())], ["label", "features"])
    return run


def train(documents: DataFrame, labels: DataFrame, most_documents: int = 600, most_lines: int = 2000) -> LineField:
    """Fit the field on up to ``most_documents`` labelled documents of each label, and ``most_lines`` lines of each.

    ``labels`` has doc_id and quality (1 for good). The sample is the documents
    with the smallest hash of their id, so it is the same on every run.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("label"))
    sample = None
    for label in (0, 1):
        part = known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_documents)
        sample = part if sample is None else sample.unionAll(part)
    ids = [(r.doc_id, r.label) for r in sample.collect()]
    if not ids:
        return ALL_CONTENT
    chosen = documents.sparkSession.createDataFrame(ids, "doc_id long, label int")
    rows = map_texts(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label"),
                     _line_features(most_lines), "label int, features binary").collect()
    texts = [(np.frombuffer(r.features, np.float32).reshape(-1, FEATURES).astype(float), r.label)
             for r in sorted(rows, key=lambda r: (r.label, bytes(r.features)))]
    return fit_field(texts)


def measure(texts: list[bytes], field: LineField, least_share: float) -> dict[str, np.ndarray]:
    """All measures of a list of texts, by name."""
    batch = TextBatch(texts)
    lines = Lines(batch)
    per_text = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags)))[batch.text_starts])
    data = batch.data
    windows, at = batch.windows(3)
    text_of = np.searchsorted(batch.first, at, side="right").astype(np.uint64)
    keys = mix(windows + mix(text_of))
    order = np.argsort(keys)
    same = np.flatnonzero(np.diff(keys[order]) == 0) if len(keys) > 1 else np.empty(0, np.int64)
    repeated = np.zeros(len(batch.starts) + 1, bool)
    for twin in (order[same], order[same + 1]) if len(same) else ():
        for k in range(3):
            repeated[at[twin] + k] = True
    sums = np.concatenate(([0], np.cumsum(repeated)))[batch.first]
    n_words, n_repeat = batch.n_words, np.diff(sums)

    scores = (lines.features @ np.array(field.weights)).tolist()
    share = np.zeros(len(texts))
    for i, (a, b) in enumerate(zip(lines.first[:-1], lines.first[1:])):
        if n_words[i]:
            share[i] = np.dot(field.best_labels(scores[a:b]), lines.words[a:b]) / n_words[i]
    failed = (n_words < 50) | (100 * n_repeat > 50 * n_words)
    return {
        "n_words": n_words,
        "word_chars": per_text(~IS_SPACE[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": per_text(_SYMBOLS[data]),
        "n_dup_lines": np.diff(np.concatenate(([0], np.cumsum(lines.repeats)))[lines.first]),
        "n_repeat_words": n_repeat, "content_share": share, "base_failed": failed,
        "kept": ~failed & (share >= least_share)}


def assess(documents: DataFrame, field: LineField, least_share: float = 0.5) -> DataFrame:
    """Measures and verdict for every row of ``documents``: doc_id and MEASURES.

    A null text counts as empty and fails. Rows with a null or repeated doc_id
    are judged like any other, one result row each; other columns are ignored.
    """
    def run(batches):
        for batch, texts in pieces(batches, "text"):
            found = measure(texts, field, least_share)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found.values())], ["doc_id", *found])

    return map_texts(documents.select("doc_id", "text"), run, f"doc_id long, {MEASURES}")


def keep_good(documents: DataFrame, field: LineField, least_share: float = 0.5) -> DataFrame:
    """The rows of ``documents`` that pass, with all their columns as they are."""
    def run(batches):
        for batch, texts in pieces(batches, "text"):
            yield batch.filter(pa.array(measure(texts, field, least_share)["kept"]))

    return map_texts(documents, run, documents.schema)


def quality_report(spark: SparkSession, location: str) -> DataFrame:
    """Measures and verdict of every document in a folder of tables."""
    documents = spark.read.parquet(f"{location}/documents.parquet")
    labels = spark.read.parquet(f"{location}/labels.parquet")
    return assess(documents, train(documents, labels))
