"""Near-duplicate documents by an LSH forest over MinHash signatures.

1. Each text becomes the set of its five-word shingles, one signature of
   MinHash bytes, and a key of the whole set. Documents with equal sets form one
   class, whatever its size; only one row per class goes on.
2. The forest holds every signature in several orders, each starting at another
   byte, and sorts each order. Signatures with a long common prefix then stand
   side by side. A row is compared with the rows before it for as long as the
   common prefix lasts, so sparse regions use short prefixes, and crowded regions
   long ones.
3. Neighbours whose signatures agree well enough are confirmed on the full
   shingle sets; connected components of the confirmed links are the groups.

The forest is searched twice. The first search links each row with one neighbour
in each order, which is enough to chain a crowd of copies, and tells which rows have
any close neighbour. The second takes only those, and compares only rows that are
still in different groups, so a large group never turns into all its pairs.

Where more rows share a long prefix than a search looks back, the whole crowd is
compared on its full shingle sets, in blocks spread over many tasks, unless it is
one group by then.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .scratch import materialise
from .textbatch import ASCII_LOWER, TextBatch, map_texts, mix, pieces, utf8_texts

WORDS = 5
HASHES = 128
ORDERS = 16
#: Least common prefix, in bytes, of candidate neighbours.
LEAST_PREFIX = 2
#: Rows looked back in one order; where more share the prefix, the longest prefixes count.
REACH = 32
#: Common prefix, in bytes, of the rows of a crowd.
CROWD_PREFIX = 4
#: Bytes of text in one block of a crowd.
CROWD_BYTES = 1 << 21
#: How far below the wanted similarity a signature may agree: four standard deviations of its estimate.
SLACK = 0.13

_MULTIPLY = (mix(np.arange(1, HASHES + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1))[:, None]
_ADD = mix(np.arange(1001, HASHES + 1001, dtype=np.uint64)).astype(np.uint32)[:, None]


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text, with A-Z in lower case."""
    hashes, begins = TextBatch([t.translate(ASCII_LOWER) for t in texts]).shingles(WORDS)
    return [np.unique(hashes[a:b]) for a, b in zip(begins[:-1], begins[1:])]


def signature(shingles: np.ndarray) -> bytes:
    """One byte of the smallest value under each hash function."""
    small = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(small), 4096):
        np.minimum(least, (small[i:i + 4096] * _MULTIPLY + _ADD).min(axis=1), out=least)
    return ((least * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8).tobytes()


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in pieces(batches, "text"):
        sets = shingle_sets(texts)
        keys = [np.array([s.sum(dtype=np.uint64), mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)]).tobytes()
                for s in sets]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary()),
             pa.array([signature(s) if len(s) else None for s in sets], pa.binary())],
            ["doc_id", "n_shingles", "set_key", "signature"])


def sketches(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_key and signature of every row."""
    return map_texts(documents.select("doc_id", "text"), _sketch,
                     "doc_id long, n_shingles long, set_key binary, signature binary")


def _neighbours(least_agreement: float, chain_agreement: float | None):
    """Pairs of near rows of different groups, from rows of id, group_id and turned signature in sorted order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before_ids, before = np.empty((0, 2), np.int64), np.empty((0, HASHES + 1), np.uint8)
        for batch in batches:
            new = len(before_ids)
            ids = np.concatenate((before_ids, np.column_stack([batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1)])))
            rows = np.concatenate((before, np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8)
                                   .reshape(-1, HASHES + 1)))
            differs = rows[1:] != rows[:-1]
            prefix = np.where(differs.any(axis=1), differs.argmax(axis=1), HASHES + 1)
            shared = np.append(HASHES + 1, prefix)
            running, found = np.full(len(rows), HASHES + 1), [np.empty((0, 4), np.int64)]
            running[:new] = 0
            close, chained = np.zeros(len(rows), bool), np.zeros(len(rows), bool)
            for back in range(1, min(REACH, len(rows) - 1) + 1):
                running[back:] = np.minimum(running[back:], shared[1:len(rows) - back + 1])
                at = np.flatnonzero(running[back:] > LEAST_PREFIX) + back  # the first byte is the order's number
                if not len(at):
                    break
                at = at[ids[at, 1] != ids[at - back, 1]]
                for i in range(0, len(at), 8192):
                    some = at[i:i + 8192]
                    agree = (rows[some, 1:] == rows[some - back, 1:]).mean(axis=1)
                    if chain_agreement is None:
                        some = some[agree >= least_agreement]
                    else:
                        near = some[agree >= least_agreement]
                        close[near] = close[near - back] = True
                        some = some[(agree >= chain_agreement) & ~chained[some]]
                        chained[some] = True
                    found.append(np.column_stack((ids[some], ids[some - back])))
            crowded = rows[REACH:][running[REACH:] > CROWD_PREFIX] if chain_agreement is not None else rows[:0]
            crowds = np.unique(crowded[:, :CROWD_PREFIX + 1] @ (1 << np.arange(8 * CROWD_PREFIX, -1, -8)))
            found.append(np.column_stack((ids[close], ids[close])))
            pairs = np.concatenate(found)
            pairs = np.where(pairs[:, :1] > pairs[:, 2:3], pairs[:, [2, 3, 0, 1]], pairs)
            yield pa.RecordBatch.from_arrays(list(map(pa.array, pairs.T)), ["a", "of_a", "b", "of_b"])
            none = pa.nulls(len(crowds), pa.int64())
            yield pa.RecordBatch.from_arrays([none, none, pa.array(crowds), none], ["a", "of_a", "b", "of_b"])
            before_ids, before = ids[-REACH:], rows[-REACH:]
    return run


def _turned(classes: DataFrame) -> DataFrame:
    """id, group_id and signature of every row in each order, the order's number first."""
    step = HASHES // ORDERS
    turned = F.expr(f"concat(unhex(lpad(hex(tree), 2, '0')), substring(signature, tree * {step} + 1), "
                    f"substring(signature, 1, tree * {step}))")
    return (classes.select("id", "group_id", "signature", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("tree"))
            .select("id", "group_id", turned.alias("turned")))


def forest_neighbours(classes: DataFrame, least_agreement: float, chain_agreement: float | None = None) -> DataFrame:
    """Rows that stand close in some order of the forest and are in different groups.

    ``classes`` has id, group_id and signature. Returns a, of_a, b and of_b: the
    ids and groups of each pair, smaller id first. With ``chain_agreement``, a row is
    paired with the nearest row before it that agrees so well, one at most in each
    order, and every row that has any neighbour is also paired with itself; rows
    with only b are the prefixes of crowds, as numbers.
    """
    ordered = (_turned(classes).repartitionByRange("turned").sortWithinPartitions("turned", "id"))
    return ordered.mapInArrow(_neighbours(least_agreement, chain_agreement), "a long, of_a long, b long, of_b long").distinct()


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known: dict[bytes, np.ndarray] = {}
            sets = []
            for column in (2, 3):
                texts = utf8_texts(batch.column(column))
                for text in texts:
                    if text not in known:
                        known[text] = shingle_sets([text])[0]
                sets.append([known[t] for t in texts])
            linked = []
            for x, y in zip(*sets):
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= percent * (len(x) + len(y) - both) and both > 0)
            yield batch.select(["of_a", "of_b"]).filter(pa.array(linked, pa.bool_()))
    return run


def confirmed_links(pairs: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """of_a and of_b of those pairs (a, of_a, b, of_b) whose full shingle sets are similar enough.

    Texts can be of any size, so they are never broadcast.
    """
    # Written first: Spark then knows how few ids these are before it plans to shuffle all texts.
    involved = materialise(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    texts = documents.select("doc_id", "text").join(involved, "doc_id")
    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}")).hint("merge")
    return (pairs.join(side("a"), "a").join(side("b"), "b").select("of_a", "of_b", "text_a", "text_b")
            .mapInArrow(_confirm(percent), "of_a long, of_b long"))


def _links_within(percent: int):
    """Links that join the groups of one table of group_id and text as all its similar pairs would."""
    def run(table: pa.Table) -> pa.Table:
        of = table.column("group_id").to_numpy()
        sets = shingle_sets(utf8_texts(table.column("text").combine_chunks()))
        sizes = np.array(list(map(len, sets)))
        begins = np.cumsum(sizes) - sizes
        shingles, code = np.unique(np.concatenate(sets), return_inverse=True)
        group = np.unique(of, return_inverse=True)[1]
        marked, links = np.zeros(len(shingles), bool), []
        # The most central text first: what it joins needs no comparison any more.
        central = np.argsort(-np.add.reduceat(np.bincount(code)[code], begins) / sizes, kind="stable")
        for i in central:
            if i != central[0] and group[i] == group[central[0]]:
                continue
            own = code[begins[i]:begins[i] + sizes[i]]
            marked[own] = True
            both = np.add.reduceat(marked[code], begins, dtype=np.int64)
            marked[own] = False
            near = np.flatnonzero((100 * both >= percent * (sizes[i] + sizes - both)) & (group != group[i]))
            joined, first = np.unique(group[near], return_index=True)
            links += [(of[i], of[j]) for j in near[first]]
            group[np.isin(group, joined)] = group[i]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"of_a": a, "of_b": b})
    return run


def crowd_links(classes: DataFrame, crowds: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """of_a and of_b of links between different groups in each crowd, a prefix in the column ``crowd``.

    Every two blocks of a crowd meet in one task.
    """
    prefix = F.conv(F.hex(F.substring("turned", 1, CROWD_PREFIX + 1)), 16, 10).cast("long")
    rows = materialise(_turned(classes).select("id", "group_id", prefix.alias("crowd")).join(crowds, "crowd", "left_semi"))
    mixed = rows.groupBy("crowd").agg(F.min("group_id").alias("low"), F.max("group_id").alias("high")).where("low <> high")
    rows = materialise(rows.join(mixed, "crowd", "left_semi"))
    texts = materialise(documents.select(F.col("doc_id").alias("id"), "text").join(rows.select("id").distinct(), "id")
                        .where(F.col("text").rlike(r"[^ \t-\r]")))
    sizes = texts.groupBy("id").agg(F.sum(F.octet_length("text")).alias("size"))
    blocks = (rows.join(sizes, "id").groupBy("crowd")
              .agg(F.ceil(F.sum("size") / CROWD_BYTES).cast("int").alias("n_blocks")))
    block, other = F.pmod(F.xxhash64("id"), "n_blocks").cast("int"), F.explode(F.expr("sequence(0, n_blocks - 1)"))
    met = (rows.join(blocks, "crowd").select("crowd", "id", "group_id", block.alias("block"), other.alias("other"))
           .select("crowd", "id", "group_id", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")))
    return (met.join(texts, "id").groupBy("crowd", "i", "j").applyInArrow(_links_within(percent), "of_a long, of_b long"))


def _joined_groups(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` with the groups that ``links`` connects as one."""
    groups = connected_components(links).select(F.col("id").alias("group_id"), "component_id")
    return classes.join(groups, "group_id", "left").select(
        "id", F.coalesce("component_id", "group_id").alias("group_id"), "set_key", "signature")


def near_duplicate_groups(documents: DataFrame, percent: int = 85) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row.

    Documents are linked where the intersection of their shingle sets has at
    least ``percent`` hundredths of the union. ``component_id`` is the smallest
    doc_id reachable by links; the document that has it is kept. A text of one
    to four words has its whole sequence as its only shingle; a text without
    words is linked with nothing. A null doc_id joins the group of an equal set,
    or else stays alone with a null component_id, and is kept only then. Rows
    with equal ids count as one document.
    """
    rows = materialise(sketches(documents))
    classes = materialise(rows.where("n_shingles > 0").groupBy("set_key", "signature").agg(F.min("doc_id").alias("id")))
    known = classes.where("id is not null").withColumn("group_id", F.col("id"))

    least = percent / 100 - SLACK
    nearest = materialise(forest_neighbours(known, least, chain_agreement=percent / 100))
    known = materialise(_joined_groups(known, confirmed_links(nearest.where("a <> b"), documents, percent)))
    close = nearest.where("a = b").select(F.col("a").alias("id"))
    across = materialise(forest_neighbours(known.join(close, "id", "left_semi"), least))
    known = _joined_groups(known, confirmed_links(across, documents, percent))
    crowds = nearest.where("a is null").select(F.col("b").alias("crowd"))
    if not crowds.isEmpty():
        known = materialise(known)
        known = _joined_groups(known, crowd_links(known, crowds, documents, percent))

    of_class = known.select("set_key", F.col("group_id").alias("component_id"))
    found = rows.select("doc_id", "n_shingles", "set_key").join(of_class, "set_key", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (found.select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """One document of each near-duplicate group, with all columns as they are.

    Identical rows are kept once. Rows without a doc_id stay, all of them.
    """
    marked = materialise(near_duplicate_groups(documents, percent).where("doc_id is not null").groupBy("doc_id")
                         .agg(F.bool_or("kept").alias("kept"), F.count(F.lit(1)).alias("n_rows"))
                         .where("not kept or n_rows > 1").select("doc_id", "kept"))
    single = documents.join(marked.select("doc_id"), "doc_id", "left_anti").select(documents.columns)
    repeated = marked.where("kept").select("doc_id")
    if repeated.isEmpty():
        return single
    return single.unionAll(documents.join(repeated, "doc_id", "left_semi").select(documents.columns)
                           .dropDuplicates(["doc_id", "text"]))


def near_duplicate_report(spark: SparkSession, location: str) -> DataFrame:
    """The near-duplicate group of every document in a folder of tables."""
    return near_duplicate_groups(spark.read.parquet(f"{location}/documents.parquet"))
