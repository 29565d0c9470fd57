"""Spelling variants against a comparison of all words with all others."""

import random
from collections import Counter

from tillroll.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    cuts = {b[:i] + b[i + 1:] for i in range(len(b))}
    if len(a) == len(b):
        return a != b and any(a[:i] + a[i + 1:] == b[:i] + b[i + 1:] for i in range(len(a)))
    return a in cuts


def expected(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 2 * counts[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w
    return {w: (form.get(w), root(w), n, len(near[w]), counts[form[w]] if w in form else None) for w, n in counts.items()}


def found(rows):
    rows = rows.collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


def test_variants_equal_comparison_of_all_pairs(spark):
    draw = random.Random(5)
    # Few letters, so that doubled letters, equal parts and chains of forms are common.
    counts = {"".join(draw.choices("abé", k=draw.randint(2, 9))): draw.choice([3, 3, 5, 6, 10, 12, 24, 50]) for _ in range(700)}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert found(spelling.variants(table)) == expected(counts)


def test_words_are_whole_latin_runs_with_ascii_in_lower_case(documents):
    rows = documents([(1, "Straße_Straße, ÀBCDE x12345 abcd\nжук"), (2, None), (3, ""), (None, "Hello Hello"), (3, "Hello" + " Hello" * 5000)])
    counts = Counter((r.doc_id, r.word) for r in spelling.words(rows).collect())
    assert counts == {(1, "straße"): 2, (1, "Àbcde"): 1, (None, "hello"): 2, (3, "hello"): 5001}
    assert {r.word: r.n for r in spelling.count_words(spelling.words(rows)).collect()} == {"hello": 5003}


def test_no_words(documents):
    assert spelling.variants(spelling.count_words(spelling.words(documents([])))).count() == 0
