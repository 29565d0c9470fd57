"""Finding benchmark items, exact or edited, in training documents.

Documents and items are scored by Smith-Waterman alignment of their words, which
bears with replaced, added and missing words. Only passages that can reach the
wanted score are aligned, and no other passage can:

* Each edit takes 1 from the score and parts at most one pair of successive words,
  so a passage that scores ``s`` has at least ``s - 1`` of the item's word pairs.
* An item of ``n`` words has ``n - 1`` pairs, so any ``n - s + 1`` of them include one
  that the passage has. The pairs that are rarest in the documents, counted in a
  first scan, serve as seeds; common phrases lead nowhere.

Test items are held in memory in blocks of a set size; a larger benchmark takes
more scans, not more memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .textbatch import ASCII_LOWER, TextBatch, map_texts, pieces

#: Words of the shortest item that is aligned; shorter ones only count as exact copies.
LEAST_WORDS = 5
ITEMS_PER_BLOCK = 20_000
#: Places in documents that are compared with items at once.
PLACES = 10_000
FOUND = "doc_id long, item_id long, score double, first_word long, n_words long"


def _ranges(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each begin on, as many as its size, one range after the other."""
    return np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


@dataclass(frozen=True)
class Block:
    """Test items and their word pairs, sorted by hash: pair, item it is from, and place in that item.

    ``least`` is the lowest score that counts for each item, and ``seeds`` are the
    indexes of the pairs that lead to an item. ``short`` has the items of fewer than
    LEAST_WORDS words, as a whole: number of words, hashes in order, and item ids.
    """

    ids: np.ndarray
    words: list[np.ndarray]
    least: np.ndarray
    pairs: np.ndarray
    owner: np.ndarray
    place: np.ndarray
    seeds: np.ndarray
    short: list[tuple[int, np.ndarray, np.ndarray]]

    @staticmethod
    def of(items: list[tuple[int, str]], least_score: float) -> Block:
        batch = TextBatch([text.encode().translate(ASCII_LOWER) for _, text in items])
        hashes, (pairs, at) = batch.hashes(), batch.windows(2)
        owner = np.searchsorted(batch.first, at, side="right") - 1
        ids, short = np.array([i for i, _ in items], np.int64), []
        for size in range(1, LEAST_WORDS):
            whole, begin = batch.windows(size)
            item = np.searchsorted(batch.first, begin, side="right") - 1
            at_ = np.flatnonzero(batch.n_words[item] == size)
            if len(at_):
                at_ = at_[np.argsort(whole[at_], kind="stable")]
                short.append((size, whole[at_], ids[item[at_]]))
        long = batch.n_words[owner] >= LEAST_WORDS
        pairs, at, owner = pairs[long], at[long], owner[long]
        order = np.argsort(pairs, kind="stable")
        return Block(ids,
                     [hashes[a:b] for a, b in zip(batch.first[:-1], batch.first[1:])],
                     np.ceil(least_score * batch.n_words).astype(np.int64),
                     pairs[order], owner[order], (at - batch.first[owner])[order], np.arange(len(pairs)), short)

    def rarest(self, counts: dict[int, int]) -> Block:
        """The same items with as few seeds as find every passage that counts, the rarest ones."""
        often = np.array([counts.get(s, 0) for s in self.pairs.astype(np.int64).tolist()], np.int64)
        order = np.lexsort((often, self.owner))
        own = self.owner[order]
        nth = np.arange(len(own)) - np.searchsorted(own, own)
        sizes = np.array([len(w) for w in self.words], np.int64)
        return replace(self, seeds=np.sort(order[nth <= (sizes - self.least)[own]]))

    def hits(self, batch: TextBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word pairs of a batch that items have: first word, and the range of equal pairs."""
        windows, at = batch.windows(2)
        if not len(self.pairs) or not len(windows):
            none = np.empty(0, np.int64)
            return none, none, none
        present = np.zeros(1 << 20, bool)
        present[self.pairs >> np.uint64(44)] = True
        maybe = np.flatnonzero(present[windows >> np.uint64(44)])
        low = np.searchsorted(self.pairs, windows[maybe], side="left")
        high = np.searchsorted(self.pairs, windows[maybe], side="right")
        return at[maybe[high > low]], low[high > low], high[high > low]

    def short_copies(self, batch: TextBatch) -> Iterator[tuple[int, int, float, int, int]]:
        """The first exact copy of each short item in each text, as ``find_items`` gives them."""
        for size, hashes, ids in self.short:
            windows, at = batch.windows(size)
            low, high = np.searchsorted(hashes, windows, "left"), np.searchsorted(hashes, windows, "right")
            seen = set()
            for i in np.flatnonzero(high > low).tolist():
                text = int(np.searchsorted(batch.first, at[i], side="right")) - 1
                for item in ids[low[i]:high[i]].tolist():
                    if (text, item) not in seen:
                        seen.add((text, item))
                        yield text, item, 1.0, int(at[i] - batch.first[text]), size

    def candidates(self, batch: TextBatch) -> Iterator[tuple[int, int, int]]:
        """Text, item and first word, were it an exact copy, of all passages with enough of an item's pairs."""
        at, low, high = self.hits(batch)
        begins, ends = np.searchsorted(self.seeds, low), np.searchsorted(self.seeds, high)
        seed, word = self.seeds[_ranges(begins, ends - begins)], np.repeat(at, ends - begins)
        text = np.searchsorted(batch.first, word, side="right") - 1
        found = np.unique(np.column_stack((text, self.owner[seed], word - self.place[seed])), axis=0)

        span = len(batch.starts) + 1
        known = np.append(np.sort(low * span + at), np.iinfo(np.int64).max)
        by_item = np.lexsort((self.place, self.owner))
        pair = np.searchsorted(self.pairs, self.pairs[by_item])
        sizes = np.array([len(w) for w in self.words], np.int64)
        first_pair = np.searchsorted(self.owner[by_item], np.arange(len(sizes)))
        for i in range(0, len(found), PLACES):
            text, item, begin = found[i:i + PLACES].T
            size, edits = sizes[item], sizes[item] - self.least[item]
            first = np.maximum(begin - edits, batch.first[text])
            last = np.minimum(begin + size + edits, batch.first[text + 1]) - 1
            which, wanted = np.repeat(np.arange(len(item)), size - 1), pair[_ranges(first_pair[item], size - 1)] * span
            held = known[np.searchsorted(known, wanted + first[which])] < wanted + last[which]
            enough = np.bincount(which[held], minlength=len(item)) >= self.least[item] - 1
            yield from found[i:i + PLACES][enough].tolist()


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best Smith-Waterman score of two word sequences, and where it ends in ``passage``.

    An equal word counts 1; a different, added or missing one takes 1 away.
    """
    steps = np.arange(len(passage))
    row, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        now = np.maximum(np.maximum(row[:-1] + np.where(passage == word, 1, -1), row[1:] - 1), 0)
        row[1:] = np.maximum.accumulate(now + steps) - steps
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best, end


def find_items(texts: list[bytes], block: Block) -> Iterator[tuple[int, int, float, int, int]]:
    """Index of the text, item id, score, first word and number of words of the best passage for each pair."""
    batch = TextBatch([t.translate(ASCII_LOWER) for t in texts])
    yield from block.short_copies(batch)
    shifts: dict[tuple[int, int], list[int]] = {}
    for text, item, begin in block.candidates(batch):
        shifts.setdefault((text, item), []).append(begin)
    if not shifts:
        return
    hashes = batch.hashes()
    for (text, item), begins in shifts.items():
        words, least = block.words[item], int(block.least[item])
        size, first, last = len(words), batch.first[text], batch.first[text + 1]
        best = (0, 0, 0)
        for near in np.split(begins, np.flatnonzero(np.diff(begins) > size) + 1):
            a, b = max(first, near[0] - size + least), min(last, near[-1] + 2 * size - least)
            score, end = align(words, hashes[a:b])
            if score > best[0]:
                _, length = align(words[::-1], hashes[a:a + end][::-1])
                best = (score, a + end - length - first, length)
        if best[0] >= least:
            yield text, int(block.ids[item]), best[0] / size, int(best[1]), int(best[2])


def _blocks(documents: DataFrame, benchmark: DataFrame, least_score: float, items_per_block: int) -> Iterator[Block]:
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    n = -(-items.count() // items_per_block)
    for k in range(n):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k)
        block = Block.of([tuple(r) for r in part.orderBy("item_id", "text").collect()], least_score)

        def count(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            seen = np.zeros(len(block.pairs), np.int64)
            for _, texts in pieces(batches, "text"):
                _, low, _ = block.hits(TextBatch([t.translate(ASCII_LOWER) for t in texts]))
                seen += np.bincount(low, minlength=len(seen))
            at = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays([pa.array(block.pairs[at].astype(np.int64)), pa.array(seen[at])], ["pair", "n"])

        counts = (map_texts(documents.select("text"), count, "pair long, n long")
                  .groupBy("pair").agg(F.sum("n").alias("n")))
        yield block.rarest({r.pair: r.n for r in counts.collect()})


def contaminated_passages(documents: DataFrame, benchmark: DataFrame, least_score: float = 0.5,
                          items_per_block: int = ITEMS_PER_BLOCK) -> DataFrame:
    """The best passage for every document and test item that it holds.

    Returns doc_id, item_id, score (alignment score by words of the item, 1 for
    an exact copy), and the passage's first word and number of words. Words are
    split at ASCII white space, and A-Z is lower-cased. Items of fewer than five
    words are found as exact copies only; null texts hold nothing. Repeated
    rows are reported each.
    """
    found = documents.sparkSession.createDataFrame([], FOUND)
    for block in _blocks(documents, benchmark, least_score, items_per_block):
        def search(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            for batch, texts in pieces(batches, "text"):
                rows = list(find_items(texts, block))
                texts_of, *rest = zip(*rows) if rows else ((),) * 5
                ids = batch.column(0).take(pa.array(texts_of, pa.int64()))
                types = (pa.int64(), pa.float64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(x, t) for x, t in zip(rest, types))],
                                                 ["doc_id", "item_id", "score", "first_word", "n_words"])
        found = found.unionAll(map_texts(documents.select("doc_id", "text"), search, FOUND))
    return found


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, least_score: float = 0.5,
                      items_per_block: int = ITEMS_PER_BLOCK) -> DataFrame:
    """The rows of ``documents`` that hold no test item, with all their columns as they are."""
    clean = documents
    for block in _blocks(documents, benchmark, least_score, items_per_block):
        def keep(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            for batch, texts in pieces(batches, "text"):
                held = {row[0] for row in find_items(texts, block)}
                yield batch.filter(pa.array([i not in held for i in range(len(texts))], pa.bool_()))
        clean = map_texts(clean, keep, documents.schema)
    return clean


def contamination_report(spark: SparkSession, location: str) -> DataFrame:
    """The benchmark items held by the documents in a folder of tables."""
    return contaminated_passages(spark.read.parquet(f"{location}/documents.parquet"),
                                 spark.read.parquet(f"{location}/benchmark.parquet"))
