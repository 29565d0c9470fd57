"""Byte-level BPE encoding and decoding of whole texts.

Long texts are cut into chunks that overlap, and every chunk is pre-tokenised
on its own. Wherever it starts, pre-tokenisation soon falls into step with that
of the chunk before; the two are stitched at the first boundary in the overlap
that both have. The pieces between the stitches are then encoded independently.
Chunks that share no boundary, such as parts of one very long word, are joined
again first, so the ids equal those of the text encoded in one go.

Decoding looks up the bytes of each id and concatenates them.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .textbatch import map_texts

#: The split pattern that the rank files were made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK = 32_768
OVERLAP = 512
KNOWN_WORDS = 300_000


def default_ranks() -> str:
    """The multilingual rank file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


class _WordIds(dict):
    """Ids of words that follow a space, found once each and forgotten when there are too many."""

    def __init__(self, encoding: tiktoken.Encoding):
        super().__init__()
        self.encoding = encoding

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        ids = self[word] = tuple(self.encoding.encode_ordinary(f" {word}"))
        return ids


#: A space before white space or the end: there, a space doesn't begin the next pre-token.
_LOOSE_SPACE = re.compile(r" (?:\s|$)")


class Tokenizer:
    """Encodes and decodes with the ranks of one file."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.words = _WordIds(self.encoding)
        self.tokens = {rank: token for token, rank in ranks.items()}

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text. A space before a word always begins a pre-token, so each word is looked up alone."""
        if _LOOSE_SPACE.search(text):
            return np.array(self.encoding.encode_ordinary(text), np.int32)
        first, *rest = text.split(" ")
        return np.fromiter(chain(self.encoding.encode_ordinary(first),
                                 chain.from_iterable(map(self.words.__getitem__, rest))), np.int32)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a rank file, loaded once in each process."""
    return Tokenizer(path)


def word_ends(text: str, begin: int, end: int) -> list[int]:
    """Pre-token boundaries of ``text`` from ``begin`` to ``end`` that stand between a word and white space.

    No pre-token reaches across such a place and none looks back over it, so a
    text may be cut there.
    """
    out = []
    for match in regex.finditer(PATTERN, text[:end + 1]):
        at = match.end()
        if begin <= at < end and not text[at - 1].isspace() and text[at:at + 1].isspace():
            out.append(at - begin)
    return out


def _boundaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index("chunk")).to_pylist()
        head = [word_ends(t, 0, OVERLAP) for t in texts]
        tail = [word_ends(t, CHUNK, CHUNK + OVERLAP) for t in texts]
        kind = pa.list_(pa.int32())
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(head, kind), pa.array(tail, kind)],
                                         [*batch.schema.names, "head", "tail"])


def stitched_pieces(texts: DataFrame) -> DataFrame:
    """Cut long texts for encoding. ``texts`` has text_key and text; returns text_key, piece_no and piece."""
    chunks = (texts.select("text_key", "text", F.explode(F.sequence(
                  F.lit(0), F.floor((F.length("text") - 1) / CHUNK).cast("int"))).alias("chunk_no"))
              .select("text_key", "chunk_no", F.expr(f"substring(text, chunk_no * {CHUNK} + 1, {CHUNK + OVERLAP})").alias("chunk"))
              .dropDuplicates(["text_key", "chunk_no"])
              .mapInArrow(_boundaries, "text_key string, chunk_no int, chunk string, head array<int>, tail array<int>"))
    by_chunk = Window.partitionBy("text_key").orderBy("chunk_no")
    begin = F.when(F.col("chunk_no") == 0, 0).otherwise(F.array_min(F.array_intersect("head", F.lag("tail").over(by_chunk))))
    cut = (chunks.withColumn("begin", begin)
           .withColumn("piece_no", F.count("begin").over(by_chunk))
           .withColumn("end", F.coalesce(F.lead("begin").over(by_chunk), F.lit(0)) + CHUNK))
    part = F.expr("substring(chunk, coalesce(begin, 0) + 1, end - coalesce(begin, 0))")
    return (cut.select("text_key", "piece_no", F.struct("chunk_no", part.alias("part")).alias("part"))
            .groupBy("text_key", "piece_no").agg(F.array_sort(F.collect_list("part")).alias("parts"))
            .select("text_key", "piece_no", F.array_join("parts.part", "").alias("piece")))


def _encode(ranks: str, column: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use = tokenizer(ranks)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                place = batch.schema.get_field_index(column)
                ids = [use.encode(text or "") for text in batch.column(place).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                kept = [i for i in range(batch.num_columns) if i != place]
                yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), lists],
                                                 [*(batch.schema.names[i] for i in kept), "ids"])
    return run


def encode_texts(documents: DataFrame, ranks: str | None = None) -> DataFrame:
    """doc_id and ids (array of int) for every row of ``documents``.

    The ids are those of the ordinary text, without special tokens. Null and
    empty texts have no ids. Rows with equal or null doc_id are encoded each.
    """
    ranks = ranks or default_ranks()
    texts = documents.select("doc_id", "text")
    is_long = F.coalesce(F.length("text"), F.lit(0)) > CHUNK
    short = map_texts(texts.where(~is_long), _encode(ranks, "text"), "doc_id long, ids array<int>")
    long = texts.where(is_long).withColumn("text_key", F.md5("text"))
    pieces = stitched_pieces(long.select("text_key", "text")).mapInArrow(
        _encode(ranks, "piece"), "text_key string, piece_no long, ids array<int>")
    joined = (pieces.groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct("piece_no", "ids"))).alias("parts"))
              .select("text_key", F.flatten("parts.ids").alias("ids")))
    return short.unionAll(long.select("doc_id", "text_key").join(joined, "text_key").select("doc_id", "ids"))


def decode_ids(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """``encoded`` with its column ids replaced by decoded, the bytes that the ids stand for; null has none."""
    ranks = ranks or default_ranks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        use = tokenizer(ranks)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                place = batch.schema.get_field_index("ids")
                decoded = [use.decode(ids or ()) for ids in batch.column(place).to_pylist()]
                yield batch.set_column(place, "decoded", pa.array(decoded, pa.binary()))

    schema = ", ".join("decoded binary" if c == "ids" else f"`{c}` {kind}" for c, kind in encoded.dtypes)
    return encoded.mapInArrow(run, schema)


def token_report(spark: SparkSession, location: str) -> DataFrame:
    """Tokens, and digests of the ids and of the decoded text, for every document in a folder of tables."""
    encoded = encode_texts(spark.read.parquet(f"{location}/documents.parquet"))
    digest = F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256)
    return (decode_ids(encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                                      digest.alias("ids_sha256"), "ids"))
            .select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")))
