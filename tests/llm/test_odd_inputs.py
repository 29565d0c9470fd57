"""Rows that once were lost or slow: short test items, rows without an id, clashing names, very many matches."""

import time

from pyspark.sql import functions as F

from tillroll.llm import decontamination, line_dedup, main_text, near_duplicates, secrets

LONG = "This line is long enough to count as a shared one."


def test_short_benchmark_items_count_as_exact_copies(spark, documents):
    items = spark.createDataFrame([(1, "Alpha beta"), (2, "gamma"), (3, ""), (4, "one two three four")], "item_id long, text string")
    rows = documents([(1, "x ALPHA beta alpha beta"), (2, "alpha x beta gammas"), (3, "gamma"), (4, "two one two three four"), (5, None)])
    found = decontamination.contaminated_passages(rows, items).collect()
    assert sorted((r.doc_id, r.item_id, r.score, r.first_word, r.n_words) for r in found) == [
        (1, 1, 1.0, 1, 2), (3, 2, 1.0, 0, 1), (4, 4, 1.0, 1, 4)]
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(rows, items).collect()) == [2, 5]


def test_rows_without_an_id_all_stay(documents):
    rows = documents([(None, "a b c d e f"), (None, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (1, "a b c d e f"), (3, None)])
    kept = near_duplicates.drop_near_duplicates(rows).collect()
    assert sorted((r.doc_id or 0) for r in kept) == [0, 0, 1, 3]


def test_shared_lines_with_clashing_column_names(documents):
    rows = documents([(i, f"own {i}\n{LONG}") for i in range(6)])
    for name in ("line_no", "signature"):
        rows = rows.withColumnRenamed(name, {"line_no": "kept_text", "signature": "n_dropped"}[name])
    kept = {r.doc_id: (r.text, r.kept_text, r.n_dropped) for r in line_dedup.drop_shared_lines(rows).collect()}
    assert kept == {i: (f"own {i}" + f"\n{LONG}" * (i == 5), "x", "y") for i in range(6)}


def seconds(action):
    begin = time.time()
    action()
    return time.time() - begin


def test_time_grows_with_the_length_of_a_text(spark, documents):
    # Made-up strings; none was ever a key.
    text = lambda n: " ".join(f"{i:020d}Ab" for i in range(n))
    search = lambda n: lambda: documents([(1, text(n))]).select(
        F.size(secrets.find_spans(F.col("text"), secrets.CANDIDATE)).alias("n")).collect()
    search(100)()
    assert seconds(search(80_000)) < 8 * seconds(search(20_000)) + 2

    lines = lambda n: "\n".join(f"{LONG} {i}" if i % 2 else str(i) for i in range(n))
    drop = lambda n: lambda: line_dedup.drop_shared_lines(documents([(i, lines(n)) for i in range(5)])).agg(F.sum("n_chars")).collect()
    drop(10)()
    assert seconds(drop(32_000)) < 8 * seconds(drop(8_000)) + 4


def test_article_sections_named_like_other_parts_stay():
    page = ('<div class="site-nav">menu words</div><article><p>First words of the text.</p>'
            '<section class="ad-hoc-analysis"><p>More words of the same text.</p></section><div class="ad">Buy this</div></article>')
    weights = main_text.Weights(1.0, {}, -0.1)
    assert main_text.extract(page, weights) == "First words of the text.\nMore words of the same text."
