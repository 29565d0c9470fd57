"""Archives, token tables and page texts: round trips on small tables the tests build."""

import base64
import hashlib
import random

import numpy as np
import pytest

from tillroll.llm import main_text, token_files, warc


def test_token_blocks_round_trip():
    rng = np.random.default_rng(1)
    for ids in ([], [0], [65_535] * 5, rng.integers(0, 65_536, 5000), rng.zipf(1.3, 9000) % 49_000, [7, 8, 9] * 3000):
        ids = np.array(ids, np.uint32)
        assert (token_files.decode_blocks(token_files.encode_blocks(ids)) == ids).all()
    damaged = bytearray(token_files.encode_blocks(np.arange(3000, dtype=np.uint32)))
    damaged[-9] ^= 1
    with pytest.raises(ValueError):
        token_files.decode_blocks(bytes(damaged))


def test_token_table_equals_the_library(spark, documents, tmp_path):
    texts = ["One two, three!", None, "", "Ünï  wörds\t x\n\nend 123", "a" * 3000]
    token_files.write_token_table(documents([*enumerate(texts), (None, "no id")]), str(tmp_path / "t"))
    tokenizer = token_files.word_ids(token_files.default_tokenizer()).tokenizer
    place = 0
    rows = sorted(token_files.read_token_table(spark, str(tmp_path / "t")).collect(), key=lambda r: r.start)
    for row, text in zip(rows, ["no id", *texts], strict=True):
        assert row.start == place
        assert row.ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END]
        place += len(row.ids)


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a/ b", "<p>é</p>\r\n\r\nWARC/1.1\r\n"), (2, None, None), (3, "http://c", "same"), (4, "http://d", "same"),
             (5, "http://e", ""), (4, "http://d", "same")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"))
    records = warc.read_archives(spark, str(tmp_path / "w"))
    got = sorted((r.record_id, r.record_type, r.refers_to, r.payload_digest, r.payload_bytes, bytes(r.payload)) for r in records.collect())
    stored = {"same": 4, "": 5}
    want = []
    for i, _, html in pages:
        html = html or ""
        again = stored.get(html, i) != i
        want.append((f"<urn:page:{i}>", "revisit" if again else "response", f"<urn:page:{stored[html]}>" if again else None,
                     "sha1:" + base64.b32encode(hashlib.sha1(html.encode()).digest()).decode(), len(html.encode()),
                     b"" if again else html.encode()))
    assert got == sorted(want, key=lambda w: w[:2])
    assert records.where("record_type = 'revisit'").count() == 2
    assert {r.record_id for r in records.where("target_uri = 'http://c'").collect()} == {"<urn:page:3>"}


def test_main_text(spark):
    rng = random.Random(1)
    article = lambda i: f"Head &amp; {i}\n" + "\n".join(" ".join(rng.choices(["sun", "sea", "wind", "sand"], k=20)) for _ in range(4))
    page = lambda text, tag: (
        "<html><head><title>t</title><style>p{}</style></head><body><nav><a href='/'>Home</a> <a href='/b'>More</a></nav>"
        f"<{tag}>" + "".join(f"<p>{b}</p>\n" for b in text.split("\n")[:2]) + "<div class='ad'>Buy <b>now</b></div>"
        + "".join(f"<p>{b}</p>" for b in text.split("\n")[2:]) + f"</{tag}><div class='comments'><p>I agree</p></div>"
        "<script>if (a < b) x('<p>no</p>')</script><footer>All rights</footer></body></html>")
    texts = [article(i) for i in range(30)]
    rows = [(i, "u", page(t, "article" if i % 2 else "div")) for i, t in enumerate(texts)] + [(90, None, None), (91, "u", ""), (92, "u", "<p")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in main_text.main_texts(pages, main_text.learn_weights(pages)).collect()}
    for i, text in enumerate(texts):
        text = text.replace("&amp;", "&")
        assert got[i] == (text, len(text))
    assert got[90] == got[91] == ("", 0)


@pytest.mark.parametrize("around", ["form action='/'", "div class='content has-sidebar'", "div id='no-sidebar'"])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_article_within_an_element_that_looks_like_a_side_part(around, tag):
    text = "\n".join(["sun and sea " * 9 + "wind"] * 3)
    page = (f"<body><{around}><nav><a href='/'>Home</a></nav><button>Search</button><select><option>All</select><{tag}>"
            + "".join(f"<p>{b}</p>" for b in text.split("\n"))
            + f"</{tag}><div class='sidebar'>More to read</div></{around.split()[0]}><form>Your name <input></form></body>")
    assert main_text.extract(page, main_text.Weights(1.0, {}, -0.5)) == text


def test_long_comments_do_not_replace_the_article():
    page = f"<main><p>{'sun ' * 20}</p></main><div class='comments'><p>{'agreed ' * 90}</p></div>"
    assert main_text.extract(page, main_text.Weights()) == ("sun " * 20).strip()


def test_best_run_is_the_best_of_all_runs():
    rng = random.Random(2)
    weights = main_text.Weights(1.0, {"p": -0.5, "a": -2.0}, -1.5)
    for _ in range(50):
        parts = [(name, "", "" if name else "w " * rng.randint(0, 3)) for name in rng.choices(["", "p", "a", "x"], k=9)]
        score = lambda a, b: sum(weights.tags.get(n, weights.unknown) if n else len(t.split()) for n, _, t in parts[a:b])
        best = max(score(a, b) for a in range(10) for b in range(a, 10))
        assert score(*main_text.best_run(parts, weights)) == pytest.approx(best)
