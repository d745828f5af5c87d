import random
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from linkloom.llm import mixing, sharding
from linkloom.llm.chat import Template, conversation_digests, format_turns
from tests.llm.helpers import doc, documents, prose


def test_targets_fill_up_to_the_limit(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 10), (None, 500), ("d", 0)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # weights 3, 1, 2, 3, 1 for a, b, c, d, null; a and c reach twice their size, then null, and b takes the rest
    assert got["a"] == 200 and got["c"] == 20 and got["d"] == 0
    assert abs(sum(got.values()) - 1.5 * 1610) < 1e-6
    assert abs(got["b"] - got[None]) < 1e-6 or got[None] == 1000


def test_mixture_meets_targets(spark):
    rng = random.Random(1)
    rows = [doc(i, prose(rng.randint(0, 60), i), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(900)]
    rows += [doc(2000, None, "b"), doc(2001, "", "e"), doc(2002, " \t\n", None)]
    docs = documents(spark, rows).withColumn("target", F.lit("kept"))
    got = mixing.mixture(docs).collect()
    assert len(got) == len(rows)
    source = {r[0]: r[3] for r in rows}
    taken, target = Counter(), {}
    for r in got:
        assert r.size == len((next(x[1] for x in rows if x[0] == r.doc_id) or "").split())
        assert 0 <= r.taken <= 2 * r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert all(abs(taken[s] - t) <= 60 for s, t in target.items())
    again = {r.doc_id: r.taken for r in mixing.mixture(docs.repartition(7)).collect()}
    assert again == {r.doc_id: r.taken for r in got}
    mix = mixing.mixed(docs)
    assert mix.columns == docs.columns
    times = Counter(r.doc_id for r in mix.collect())
    assert all(times[r.doc_id] * r.size == r.taken for r in got)
    assert mixing.mixture(docs.limit(0)).count() == 0


def test_shards_are_even_and_gapless(spark):
    rows = [doc(i // 2, prose(i % 9, i // 2)) for i in range(501)] + [doc(None, None)] * 3
    docs = documents(spark, rows).withColumnsRenamed({"lang": "slot", "source": "bucket"})
    out = sharding.sharded(docs, 8)
    assert out.columns == ["doc_id", "text", "bucket", "n_chars", "shard", "slot"]
    got = out.collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter((r[0], r[1]) for r in rows)
    for shard in range(8):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) == 63
    assert [r.doc_id for r in sorted(got, key=lambda r: (r.shard, r.slot))] != sorted((r[0] for r in rows), key=lambda i: (i is None, i))
    assert sharding.sharded(docs.limit(0)).count() == 0


def test_digests_are_of_the_sharded_texts(spark, tmp_path, monkeypatch):
    rows = [doc(i, prose(5, i)) for i in range(50)] + [doc(50, None), doc(51, "é")]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    digests = lambda change: {i: (len(change(t or "").encode()) + 1, crc32(change(t or "").encode())) for i, t, *_ in rows}
    found = lambda: {r.doc_id: (r.size, r.text_crc32) for r in sharding.document_shards(spark, str(tmp_path)).collect()}
    assert found() == digests(str)
    shuffled = sharding.sharded
    monkeypatch.setattr(sharding, "sharded", lambda *a: shuffled(*a).withColumn("text", F.substring("text", 1, 3)))
    assert found() == digests(lambda text: text[:3])


def test_written_shards_read_back_in_order(spark, tmp_path):
    shards = sharding.sharded(documents(spark, [doc(i, prose(5, i)) for i in range(100)]), 4)
    sharding.write_shards(shards, str(tmp_path / "out"))
    back = spark.read.parquet(str(tmp_path / "out" / "shard=2"))
    assert [r.slot for r in back.collect()] == list(range(25))


# All conversations below are made up for the tests.
def test_control_strings_survive_the_round_trip():
    template, rng = Template(), random.Random(4)
    parts = ["\\", "<", "|", "<|im_end|>", "<|im_start|>", "im_end|>", "assistant", "\n"]
    for _ in range(3000):
        turns = [(role, "".join(rng.choices(parts, k=rng.randrange(8)))) for role in ("system", "user", "assistant")]
        formatted = "".join(text for turn in turns for text, _ in template.segments(*turn))
        assert template.parse(formatted) == turns
        assert formatted.count("<|im_end|>") == 3


def test_turn_order_and_loss(spark):
    rows = [
        (1, 1, "assistant", "fine <|im_end|>"),
        (1, 0, "user", "hello"),
        (2, 0, "assistant", "too early"),
        (3, 0, "system", None),
        (3, 1, "user", ""),
        (3, 2, "user", "again"),
        (4, None, None, "lost"),
        (None, 0, "user", "nobody"),
        (0, 0, "user", "zero"),
        (0, 0, "user", "zero"),
    ]
    formatted = format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in conversation_digests(formatted).collect()}
    assert {i: (r.n_turns, r.loss_chars, r.valid) for i, r in got.items()} == {
        1: (2, 15, True), 2: (1, 9, False), 3: (3, 0, False), 4: (1, 0, False), None: (1, 0, True), 0: (2, 0, False),
    }
    learned = [s["text"] for r in formatted.filter("conv_id = 1").collect() for s in r.segments if s["loss"]]
    assert learned == ["fine <\\|im_end|>"]
    assert conversation_digests(formatted.limit(0)).count() == 0


@pytest.mark.parametrize("target", [6, 90, 60_006])
def test_mix_cuts_where_the_budget_ends(spark, target):
    docs = documents(spark, [doc(i, "one two three") for i in range(20_000)])
    targets = spark.createDataFrame([("web", float(target))], "source string, target double")
    plan = mixing.mix_plan(docs, targets).first()
    taken = mixing.mixed(docs, targets).count() * 3
    assert abs(taken - target) <= 3 and plan.epochs == target // 60_000
