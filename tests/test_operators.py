"""Building blocks checked against plain-Python versions on small inputs with odd rows."""

import random

import pytest
from pyspark.sql import functions as F

from tillroll.functions import json as J
from tillroll.functions.text import clean_url, slugify
from tillroll.operators.dedup import top_distinct
from tillroll.operators.identity import number_rows
from tillroll.operators.prefix import running_sums
from tillroll.operators.state_machine import apply_moves


def test_strict_json(spark):
    cases = {
        '{"a": 5}': True, ' {"a": 5} ': True, '{"a": 5} x': False, '{a: 5}': False, "{'a': 5}": False,
        '{"a": 5, "a": 6}': False, '{"a": 5': False, '[1, 2]': True, '{"a": {"b": 1, "b": 2}}': False,
        '{"a": 1} {"b": 2}': False, '"text"': True, '': False,
    }
    df = spark.createDataFrame([(k,) for k in cases], "b string")
    got = {r.b: r.ok for r in df.select("b", J.is_valid_json(F.col("b")).alias("ok")).collect()}
    assert got == cases
    objs = spark.createDataFrame([('[1]',), ('{"x": 1}',), (None,)], "b string")
    flags = [r.o for r in objs.select(J.parse_object(F.col("b")).isNotNull().alias("o")).collect()]
    assert flags == [False, True, False]


def test_json_field_types(spark):
    df = spark.createDataFrame([('{"q": 5, "f": 5.0, "s": "5", "b": true, "n": null}',)], "b string")
    o = J.parse_object(F.col("b"))
    r = df.select(J.json_int(o, "q").alias("q"), J.json_int(o, "f").alias("f"), J.json_int(o, "s").alias("s"),
                  J.json_bool(o, "b").alias("b"), J.json_int(o, "n").alias("n"),
                  J.has_field(o, "n").alias("hn"), J.has_field(o, "q").alias("hq")).first()
    assert (r.q, r.f, r.s, r.b, r.n, r.hn, r.hq) == (5, None, None, True, None, False, True)


def test_slug_and_url(spark):
    df = spark.createDataFrame([("Shelf Photo 12 Été!",), ("***",), ("a" * 50 + " b",)], "l string")
    got = [r[0] for r in df.select(slugify(F.col("l"))).collect()]
    assert got == ["shelf-photo-12-t", "product", "a" * 40]
    urls = spark.createDataFrame([("  /img/a.png \t",), ("   ",), (None,)], "u string")
    assert [r[0] for r in urls.select(clean_url(F.col("u"))).collect()] == ["/img/a.png", None, None]


@pytest.fixture
def many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_number_rows_matches_rank(spark, many_partitions):
    ids = random.Random(7).sample(range(1, 10_000), 500)
    df = spark.createDataFrame([(i,) for i in ids], "k bigint")
    got = {r.k: r.n for r in number_rows(df, "k", "n", start=100).collect()}
    want = {k: 100 + i + 1 for i, k in enumerate(sorted(ids))}
    assert got == want


def test_number_rows_moves_rows_once(spark, many_partitions):
    df = spark.createDataFrame([(i % 300, f"row {i % 300}") for i in range(700)], "k bigint, v string")
    numbered = number_rows(df, "k", "n", copies=True)
    assert {(r.k, r.v, r.n) for r in numbered.collect()} == {(k, f"row {k}", k + 1) for k in range(300)}
    assert numbered.count() == 300  # copies are gone
    assert "Window [row_number" not in numbered._jdf.queryExecution().toString()


def test_running_sums_match_loop(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["hot", "hot", "hot", "a", "b"]), s, rnd.randint(-5, 9)) for s in rnd.sample(range(5000), 400)]
    df = spark.createDataFrame(rows, "k string, s bigint, v bigint")
    got = {(r.k, r.s): r.before for r in running_sums(df, "k", "s", {"before": F.col("v")}, range_width=64).collect()}
    want = {}
    for k in {r[0] for r in rows}:
        acc = 0
        for _, s, v in sorted(r for r in rows if r[0] == k):
            want[(k, s)] = acc
            acc += v
    assert got == want


def sequential_admission(requests, stock):
    left = dict(stock)
    out = {}
    for seq in sorted(requests):
        demand = requests[seq]
        ok = all(left.get(p, 0) >= q for p, q in demand.items())
        out[seq] = ok
        if ok:
            for p, q in demand.items():
                left[p] -= q
    return out


MOVES = {"pending": ("confirmed", "cancelled"), "confirmed": ("shipped", "cancelled"), "shipped": ("completed",)}


def test_state_machine_matches_sequential(spark):
    rnd = random.Random(5)
    statuses = ["pending", "confirmed", "shipped", "completed", "cancelled", "Pending"]
    starts = {k: rnd.choice(statuses) for k in range(1, 15)}
    reqs = [(rnd.randint(1, 14), seq, rnd.choice(statuses[1:5])) for seq in rnd.sample(range(1, 5000), 300)]
    start_df = spark.createDataFrame(list(starts.items()), "key bigint, state string")
    req_df = spark.createDataFrame(reqs, "key bigint, seq bigint, to string")
    got = {(r.key, r.seq): (r.from_state, r.to_state) for r in apply_moves(start_df, req_df, MOVES).collect()}
    want = {}
    state = dict(starts)
    for key, seq, to in sorted(reqs, key=lambda r: r[1]):
        if to in MOVES.get(state[key], ()):
            want[(key, seq)] = (state[key], to)
            state[key] = to
    assert got == want


def test_top_distinct_skips_copies(spark):
    rows = [(i, i * 10) for i in range(1, 30)]
    rows += [(29, 290)] * 7 + [(28, 280)] * 3   # delivered more than once
    df = spark.createDataFrame(rows, "log_id bigint, ts bigint")
    got = [r.log_id for r in top_distinct(df, "log_id", [F.desc("ts"), F.desc("log_id")], 5).collect()]
    assert got == [29, 28, 27, 26, 25]
    assert top_distinct(df, "log_id", [F.desc("ts")], None).count() == 29


def test_next_values_match_loop(spark):
    from tillroll.operators.prefix import next_values
    rnd = random.Random(13)
    rows = [(rnd.choice(["hot", "hot", "a"]), s, s * 10) for s in rnd.sample(range(3000), 200)]
    df = spark.createDataFrame(rows, "k string, s bigint, v bigint")
    got = {(r.k, r.s): r.next_v for r in next_values(df, "k", "s", ["v"], range_width=50).collect()}
    want = {}
    for k in {r[0] for r in rows}:
        mine = sorted(r for r in rows if r[0] == k)
        for i, (_, s, _) in enumerate(mine):
            want[(k, s)] = mine[i + 1][2] if i + 1 < len(mine) else None
    assert got == want


def test_size_shuffles(spark):
    from tillroll.session import size_shuffles
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        assert size_shuffles(spark, 100 * (128 << 20)) == 100
        assert size_shuffles(spark, 1) == 2 * spark.sparkContext.defaultParallelism
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_number_rows_on_text_keys(spark, many_partitions):
    keys = [f"k{random.Random(9).random():.12f}-{i}" for i in range(300)]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r.k: r.n for r in number_rows(df, "k", "n").collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}


def test_json_text_cannot_close_its_wrapping(spark):
    texts = ['{"a": 1}] x', '{"a":1}],[2', '{"a": 1}} x', '1, 2', '{"a": 1}', ' [1] ', '1}', '2]', '{"a": [1, {"b": 2}]}', '']
    df = spark.createDataFrame([(t,) for t in texts], "b string")
    got = [r.ok for r in df.select(J.is_valid_json(F.col("b")).alias("ok")).collect()]
    assert got == [False, False, False, False, True, True, False, False, True, False]


def test_json_is_parsed_once_for_all_checks(spark):
    texts = ['{"a":1}', '{"a":[1]}', '{"a":1}],[1', '{"a":1},2', '[1]}', '{"a":"]"}', None]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "i int, b string").withColumn("o", J.parse_object(F.col("b")))
    assert [r.ok for r in df.orderBy("i").select(F.col("o").isNotNull().alias("ok")).collect()] == [True, True, False, False, False, True, False]
    plan = df._jdf.queryExecution().analyzed().toString()
    assert plan.count("try_parse_json") == 2  # the second only for texts with a closing bracket
