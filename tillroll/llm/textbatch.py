"""Words and word windows of many texts at once, as numpy arrays.

Words are runs of bytes other than the six ASCII white-space characters. Every
word has a 64-bit hash from a prefix sum over the bytes of the batch, so no
Python object is made per word. Hashes are the same in every process.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SPACES = b" \t\n\x0b\x0c\r"
IS_SPACE = np.isin(np.arange(256), list(SPACES))
ASCII_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_STEP = np.uint64(0xD1342543DE82EF95)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that all output bits depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n-1 of the base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


class TextBatch:
    """The words of a list of UTF-8 texts.

    ``starts`` and ``ends`` are byte positions in ``data``, where the texts stand
    one after the other with a line feed behind each; the words of text ``i`` are
    ``first[i]`` to ``first[i + 1] - 1``.
    """

    def __init__(self, texts: list[bytes]):
        self.raw = b"\n".join(texts) + b"\n"
        self.data = np.frombuffer(self.raw, np.uint8)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.text_starts = np.concatenate(([0], np.cumsum(sizes + 1)))
        inside = (~IS_SPACE[self.data]).view(np.int8)
        edges = np.flatnonzero(np.diff(inside, prepend=np.int8(0)))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.n_words = np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        power, inverse = _powers_to(len(self.data))
        total = np.concatenate(([np.uint64(0)], np.cumsum(_BYTE_VALUE[self.data] * power)))
        return mix((total[self.ends] - total[self.starts]) * inverse[self.starts]
                   + (self.ends - self.starts).astype(np.uint64))

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and first word of each window of ``n`` words within one text."""
        words = self.hashes()
        count = len(words) - n + 1
        if count <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        joined = words[:count].copy()
        for k in range(1, n):
            joined = joined * _STEP + words[k:count + k]
        last = np.repeat(self.first[1:], self.n_words)[:count]
        at = np.flatnonzero(np.arange(count) + n <= last)
        return mix(joined[at]), at

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the ``n``-word windows, and where each text's hashes begin.

        A text of fewer words has one shingle, its whole word sequence; a text
        without words has none.
        """
        windows, _ = self.windows(n)
        short = (self.n_words > 0) & (self.n_words < n)
        sizes = np.where(short, 1, np.maximum(self.n_words - n + 1, 0))
        begins = np.concatenate(([0], np.cumsum(sizes)))
        if not short.any():
            return windows, begins
        words, whole = self.hashes(), []
        for i in np.flatnonzero(short):
            joined = np.zeros(1, np.uint64)
            for word in words[self.first[i]:self.first[i + 1]]:
                joined = joined * _STEP + word
            whole.append(mix(joined + np.uint64(self.n_words[i]) * _BASE)[0])
        out = np.empty(begins[-1], np.uint64)
        is_short = np.zeros(begins[-1], bool)
        is_short[begins[:-1][short]] = True
        out[is_short], out[~is_short] = whole, windows
        return out, begins


def utf8_texts(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as bytes; null counts as empty."""
    as_binary = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [x or b"" for x in column.cast(as_binary).to_pylist()]


#: Rows of texts handed to Python at a time.
ROWS_AT_A_TIME = 1000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def map_texts(texts: DataFrame, run: Callable, schema) -> DataFrame:
    """``mapInArrow`` for rows with whole texts.

    Rows are handed over 1,000 at a time, which spares the memory of executors; the
    session keeps that setting.
    """
    conf = texts.sparkSession.conf
    if int(conf.get(_BATCH_SETTING)) > ROWS_AT_A_TIME:
        conf.set(_BATCH_SETTING, str(ROWS_AT_A_TIME))
    return texts.mapInArrow(run, schema)


def pieces(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 1 << 18,
           ) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut record batches so that the texts of each piece have about ``most_bytes``; a longer text stands alone."""
    for batch in batches:
        texts = utf8_texts(batch.column(batch.schema.get_field_index(column)))
        begin = size = 0
        for i, text in enumerate(texts):
            if size and size + len(text) > most_bytes:
                yield batch.slice(begin, i - begin), texts[begin:i]
                begin, size = i, 0
            size += len(text) + 1
        if begin < len(texts):
            yield batch.slice(begin), texts[begin:]
