"""Token ids in compressed binary blocks.

A token table has one row per segment of whole documents, in ascending order of
their ids. A segment's payload is a header, then blocks of 2,048 ids that are
coded apart from each other, each with its length and checksum.

Within a block, an adaptive range coder spends few bits on expected ids. Three
predictions are mixed: the id that last followed the previous two ids, the one
that last followed the previous one, and how often ids of similar rank have come
so far. The first two gain weight as they prove right. All blocks of a segment
are coded side by side, one id of each at a time.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .scratch import shared_folder
from .textbatch import map_texts

END = 1
BLOCK = 2048
SEGMENT = 1_000_000
MAGIC = b"TKB1"
MOST_ID = 65_535
SLOTS = 1024
KNOWN_WORDS = 150_000
SCHEMA = ("part int, segment int, n_ids long, doc_ids array<long>, lengths array<long>, payload binary")

#: Ids in groups that grow by a third each: vocabularies number their tokens by frequency.
_BOUNDS = np.unique(np.round(64 * 1.33 ** np.arange(-15, 26)).clip(0, MOST_ID + 1).astype(np.int64))
_BOUNDS[0], _BOUNDS[-1] = 0, MOST_ID + 1
_SIZES = np.diff(_BOUNDS)
_GROUP = np.repeat(np.arange(len(_SIZES)), _SIZES)
#: What a group gains when one of its ids comes: a multiple of its size, so that its ids stay equally likely.
_GAIN = -(-2048 // _SIZES) * _SIZES
_LOW, _WORD = np.uint64((1 << 32) - 1), np.uint64(16)
_TOP = np.uint64(48)


class Mixer:
    """The state of the model for many blocks at once, and the share of the code range that each id has."""

    def __init__(self, blocks: int):
        self.rows = np.arange(blocks)
        self.groups = np.tile(_SIZES, (blocks, 1))
        self.following = np.zeros((2, blocks * SLOTS), np.int32)
        self.trust = np.zeros((2, blocks * SLOTS), np.int8)
        self.right = np.ones((2, blocks * 4), np.int64)
        self.wrong = np.full((2, blocks * 4), 2, np.int64)
        self.last = np.zeros((2, blocks), np.int64)

    def predict(self) -> None:
        """Set the guesses, their weights and the total for the next id."""
        one, two = self.last
        self.slots = np.stack(((one * 40_503 >> 6) % SLOTS, ((one * 40_503 + two * 30_011) >> 4) % SLOTS)) + self.rows * SLOTS
        self.sums = np.cumsum(self.groups, axis=1)
        plain = self.sums[:, -1]
        self.guess, self.weight, self.record = [], [], []
        for k in (0, 1):
            trust = self.trust[k][self.slots[k]]
            record = self.rows * 4 + trust
            odds = np.minimum(plain * self.right[k][record] // self.wrong[k][record], plain * 16)
            self.guess.append(self.following[k][self.slots[k]])
            self.weight.append(np.where(trust > 0, odds, 0))
            self.record.append((trust, record))
        self.total = plain + self.weight[0] + self.weight[1]

    def plain_range(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Begin and width of ids by group counts alone."""
        group = _GROUP[ids]
        held = self.groups[self.rows, group]
        width = held // _SIZES[group]
        return self.sums[self.rows, group] - held + (ids - _BOUNDS[group]) * width, width

    def range_of(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        begin, width = self.plain_range(ids)
        for guess, weight in zip(self.guess, self.weight):
            begin = begin + weight * (guess < ids)
            width = width + weight * (guess == ids)
        return begin, width

    def id_at(self, value: np.ndarray) -> np.ndarray:
        """The id whose range holds ``value``."""
        swap = self.guess[0] > self.guess[1]
        near, far = np.where(swap, self.guess[1], self.guess[0]), np.where(swap, self.guess[0], self.guess[1])
        w_near, w_far = np.where(swap, self.weight[1], self.weight[0]), np.where(swap, self.weight[0], self.weight[1])
        (a, a_width), (b, b_width) = self.plain_range(near), self.plain_range(far)
        is_near = (value >= a) & (value < a + a_width + w_near)
        value = np.where(value >= a + a_width + w_near, value - w_near, value)
        past = ~is_near & (value >= b)
        is_far = past & (value < b + b_width + w_far) & ((w_far > 0) | (value < b + b_width))
        value = np.where(past & ~is_far, value - w_far, value)
        group = np.minimum((self.sums <= value[:, None]).sum(axis=1), len(_SIZES) - 1)
        held = self.groups[self.rows, group]
        plain = _BOUNDS[group] + (value - self.sums[self.rows, group] + held) // (held // _SIZES[group])
        return np.where(is_near, near, np.where(is_far, far, np.minimum(plain, MOST_ID)))

    def learn(self, ids: np.ndarray) -> None:
        group = _GROUP[ids]
        self.groups[self.rows, group] += _GAIN[group]
        for k in (0, 1):
            trust, record = self.record[k]
            hit = self.guess[k] == ids
            self.right[k][record] += hit
            self.wrong[k][record] += ~hit
            replace = ~hit & (trust <= 1)
            self.following[k][self.slots[k]] = np.where(replace, ids, self.guess[k])
            self.trust[k][self.slots[k]] = np.where(hit, np.minimum(trust + 1, 3), np.where(replace, 1, trust - 1))
        self.last = np.stack((ids, self.last[0]))


def _settle(low: np.ndarray, span: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Blocks whose highest 16 bits are final, and the ranges, cut short where they are too narrow to go on."""
    final = ((low ^ (low + span)) >> _TOP) == 0
    narrow = ~final & (span <= _LOW)
    return final | narrow, np.where(narrow, (~low + np.uint64(1)) & _LOW, span)


def encode_blocks(ids: np.ndarray) -> bytes:
    """Code ids from 0 to 65,535 as a payload."""
    blocks = -(-len(ids) // BLOCK)
    columns = np.zeros(blocks * BLOCK, np.int64)
    columns[:len(ids)] = ids
    columns = columns.reshape(blocks, BLOCK).T.copy()
    model = Mixer(blocks)
    low, span = np.zeros(blocks, np.uint64), np.full(blocks, (1 << 64) - 1, np.uint64)
    words, length = np.zeros((blocks, 2 * BLOCK + 8), np.uint16), np.zeros(blocks, np.int64)
    for now in columns if blocks else ():
        model.predict()
        begin, width = model.range_of(now)
        step = span // model.total.astype(np.uint64)
        low, span = low + step * begin.astype(np.uint64), step * width.astype(np.uint64)
        while True:
            go, span = _settle(low, span)
            at = np.flatnonzero(go)
            if not len(at):
                break
            words[at, length[at]] = (low[at] >> _TOP).astype(np.uint16)
            length[at] += 1
            low[at] <<= _WORD
            span[at] <<= _WORD
        model.learn(now)
    for k in range(4):
        words[np.arange(blocks), length + k] = (low >> np.uint64(48 - 16 * k)).astype(np.uint16)
    coded = [words[i, :n + 4].astype("<u2").tobytes() for i, n in enumerate(length)]
    heads = b"".join(struct.pack("<II", len(c), zlib.crc32(c)) for c in coded)
    return MAGIC + struct.pack("<QI", len(ids), blocks) + heads + b"".join(coded)


def decode_blocks(payload: bytes) -> np.ndarray:
    """The ids of a payload. Raises ValueError where a block doesn't match its checksum."""
    if payload[:4] != MAGIC:
        raise ValueError("not a payload of token blocks")
    number, blocks = struct.unpack_from("<QI", payload, 4)
    if not blocks:
        return np.empty(0, np.uint32)
    heads = np.frombuffer(payload, "<u4", 2 * blocks, 16).reshape(-1, 2).astype(np.int64)
    at, words = 16 + 8 * blocks, np.zeros((blocks, int(heads[:, 0].max()) // 2 + 8), np.uint64)
    for i, (size, checksum) in enumerate(heads.tolist()):
        coded = payload[at:at + size]
        if zlib.crc32(coded) != checksum:
            raise ValueError(f"token block {i} is damaged")
        words[i, :size // 2] = np.frombuffer(coded, "<u2")
        at += size
    model, rows = Mixer(blocks), np.arange(blocks)
    low, span = np.zeros(blocks, np.uint64), np.full(blocks, (1 << 64) - 1, np.uint64)
    code = words[:, 0] << np.uint64(48) | words[:, 1] << np.uint64(32) | words[:, 2] << _WORD | words[:, 3]
    place = np.full(blocks, 4)
    columns = np.empty((BLOCK, blocks), np.uint32)
    for t in range(BLOCK):
        model.predict()
        total = model.total.astype(np.uint64)
        step = span // total
        now = model.id_at(np.minimum((code - low) // step, total - np.uint64(1)).astype(np.int64))
        begin, width = model.range_of(now)
        low, span = low + step * begin.astype(np.uint64), step * width.astype(np.uint64)
        while True:
            go, span = _settle(low, span)
            some = np.flatnonzero(go)
            if not len(some):
                break
            low[some] <<= _WORD
            span[some] <<= _WORD
            code[some] = code[some] << _WORD | words[rows[some], place[some]]
            place[some] += 1
        model.learn(now)
        columns[t] = now
    return columns.T.reshape(-1)[:number]


class _WordIds(dict):
    """Ids of words between spaces. When there are too many, those not used since the last time are forgotten."""

    def __init__(self, path: str):
        super().__init__()
        self.before: dict[str, tuple[int, ...]] = {}
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= KNOWN_WORDS:
            self.before = dict(self)
            self.clear()
        ids = self.before.get(word)
        if ids is None:
            ids = tuple(self.tokenizer.encode(word, add_special_tokens=False).ids)
        self[word] = ids
        return ids


    def forget(self) -> None:
        self.before.clear()
        self.clear()


@lru_cache(maxsize=2)
def word_ids(path: str) -> _WordIds:
    return _WordIds(path)


_SPACE = re.compile("[ \n]")


def text_ids(text: str, words: _WordIds) -> np.ndarray:
    """The ids of a text and the end id. This tokenizer drops white space, so words are encoded apart."""
    return np.fromiter(chain(chain.from_iterable(map(words.__getitem__, _SPACE.split(text))), (END,)), np.uint32)


def default_tokenizer() -> str:
    """The word tokenizer in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def write_token_table(documents: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Write the ids of all documents to a token table at ``path``, in ascending order of doc_id.

    Each document's ids end with id 1; a null or empty text has that id alone.
    Rows without a doc_id come first, and rows with equal ones in the order of
    their texts.
    """
    tokenizer = tokenizer or default_tokenizer()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, segment = word_ids(tokenizer), TaskContext.get().partitionId(), 0
        docs, ids, size = [], [], 0

        def row() -> pa.RecordBatch:
            values = [part], [segment], [size], [docs], [[len(x) for x in ids]], [encode_blocks(np.concatenate(ids))]
            types = pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)],
                                              ["part", "segment", "n_ids", "doc_ids", "lengths", "payload"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                docs.append(doc_id)
                ids.append(text_ids(text.as_py() or "", words))
                size += len(ids[-1])
                if size >= SEGMENT:
                    yield row()
                    segment += 1
                    docs, ids, size = [], [], 0
        if docs:
            yield row()
        words.forget()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    map_texts(ordered, run, SCHEMA).write.parquet(path)


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token table: doc_id, start (ids of all documents before it), ids (array of int) and ids_crc32.

    ``ids_crc32`` is the checksum of the ids as unsigned 32-bit little-endian integers.
    """
    table = spark.read.schema(SCHEMA).parquet(path)
    parts = sorted(table.groupBy("part").agg(F.sum("n_ids").alias("n")).collect())  # a row for each file written
    before, total = [], 0
    for part, n in parts:
        before.append((part, total))
        total += n
    earlier = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = (table.select("part", "segment", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("start"))
              .join(F.broadcast(spark.createDataFrame(before, "part int, before long")), "part")
              .select("part", "segment", (F.col("start") + F.col("before")).alias("start")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                ids = decode_blocks(row["payload"]).astype(np.int32)
                ends = np.cumsum([0, *row["lengths"]])
                for a in range(0, len(row["doc_ids"]), 500):
                    own = ends[a:a + 501]
                    lists = pa.ListArray.from_arrays(pa.array((own - own[0]).astype(np.int32)), pa.array(ids[own[0]:own[-1]]))
                    sums = [zlib.crc32(ids[i:j].astype("<u4").tobytes()) for i, j in zip(own[:-1], own[1:])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(row["doc_ids"][a:a + 500], pa.int64()), pa.array(row["start"] + own[:-1]), lists,
                         pa.array(sums, pa.int64())], ["doc_id", "start", "ids", "ids_crc32"])

    return (table.join(starts, ["part", "segment"]).select("start", "doc_ids", "lengths", "payload")
            .mapInArrow(run, "doc_id long, start long, ids array<int>, ids_crc32 long"))


def token_table_report(spark: SparkSession, location: str) -> DataFrame:
    """Write the token table of the documents in a folder of tables; place, length and checksum of each as read back."""
    path = shared_folder(spark)
    write_token_table(spark.read.parquet(f"{location}/documents.parquet"), path)

    return read_token_table(spark, path).select(
        "doc_id", "start", F.size("ids").cast("long").alias("n_tokens"), "ids_crc32")
