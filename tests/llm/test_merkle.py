"""Manifest proofs against a tree built step by step."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tillroll.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, pos string, hash string"


def digest(text):
    return sha256(text.encode()).hexdigest()


def levels(hashes):
    out = [hashes]
    while len(out[-1]) > 1:
        out.append([digest("".join(out[-1][i:i + 3])) for i in range(0, len(out[-1]), 3)])
    return out


def leaf(row):
    values = [row[0], row[3], row[2], row[4], row[1]]
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def expected(rows, changed):
    """doc_id -> (leaf, subroot, root, proof, folded root)."""
    sources = {}
    for row in rows:
        sources.setdefault(row[3], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: levels([leaf(r) for r in sorted(sources[s])]) for s in names}
    top = levels([trees[s][-1][0] for s in names])
    out = {}
    for at, source in enumerate(names):
        for place, row in enumerate(sorted(sources[source])):
            folded, proof, p = leaf(changed(row)), [], place
            for tree, p in ((trees[source], place), (top, at)):
                for level in tree[:-1]:
                    before, after = "".join(level[p // 3 * 3:p]), "".join(level[p + 1:p // 3 * 3 + 3])
                    proof += [before, after]
                    folded, p = digest(before + folded + after), p // 3
            out[row[0]] = (leaf(row), trees[source][-1][0], top[-1][0], digest("".join(proof)), folded)
    return out


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA)


# One source has more leaves than a task derives, its last run has one leaf; another has a single document.
@pytest.mark.parametrize("n_large", [2 * merkle.BLOCK + 1, 4])
def test_proofs_equal_those_of_a_plain_tree(spark, n_large):
    rows = [(i, f"text {i}\n", "en", "large", i) for i in range(n_large)]
    rows += [(-1, None, None, None, None), (-2, "", "de", "", 0), (-3, "é\n" * 50_000, "fr", "ü", 1), (-4, "a\nb", "fr", "ü", 1)]
    documents = table(spark, rows).withColumn("now", F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text")))
    result = merkle.check(merkle.build(documents, found_text="now")).collect()
    strip = lambda r: (r[0], r[1].replace("\n", "") if r[1] and r[0] % 2 == 0 else r[1], *r[2:])
    assert {r.doc_id: tuple(r)[1:6] for r in result} == expected(rows, strip)
    assert len(result) == len(rows)
    assert all(r.verified == (r.folded_root == r.root) for r in result)
    assert {r.doc_id for r in result if not r.verified and r.doc_id < 0} == {-4}


def test_missing_nodes_are_those_no_held_leaf_gives():
    import numpy as np
    assert merkle.missing_nodes(np.array([3, 4]), 10) == [(0, 5), (1, 0), (1, 2), (2, 1)]
    assert merkle.missing_nodes(np.arange(10), 10) == [] == merkle.missing_nodes(np.array([0]), 1)


def test_repeated_rows_are_leaves_of_their_own_and_no_rows_give_none(spark):
    twice = merkle.check(merkle.build(table(spark, [(1, "a", "en", "s", 1)] * 2 + [(None, "a", "en", "s", 1)]))).collect()
    assert len(twice) == 3 and all(r.verified for r in twice)
    empty = merkle.build(table(spark, []))
    assert empty.root is None and merkle.check(empty).count() == 0
