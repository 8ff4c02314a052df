"""Chat formatting by round trips, and shards by their limits.  All turns and texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from bundleforge.llm.chat import conversation_digests, format_conversations
from bundleforge.llm.sharding import extendible_shards, write_shards

PARTS = ["<|turn|>", "<|text|>", "<|end|>", "<", "|", "\\", "<\\|", "<\\\\|", "<|", "|>", "\n", "ok", "é😀", "</s>[INST]", "$1", " "]


def test_conversations_survive_the_round_trip(spark):
    chance = random.Random(7)
    text = lambda: "".join(chance.choices(PARTS, k=chance.randint(0, 8)))
    rows = [(c, t, chance.choice(["user", "assistant", text()]), text()) for c in range(150) for t in range(chance.randint(1, 6))]
    rows += [(900, 0, None, None), (900, None, "assistant", "first"), (900, 1, "assistant", None), (900, 1, "assistant", None),
             (None, 0, "user", "x"), (901, 0, "assistant", "long " * 50_000)]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, pos string")
    formatted = format_conversations(turns)
    found = {r["conv_id"]: r for r in conversation_digests(formatted).collect()}
    sources: dict = {}
    for conv, turn, role, said in rows:
        sources.setdefault(conv, []).append((turn is not None, turn or 0, role or "", said or ""))
    assert set(found) == set(sources)
    for conv, own in sources.items():
        own = sorted(own, key=lambda t: (t[0], t[1], t[2].encode(), t[3].encode()))
        told = "".join(f"{role}\n{said}\n" for *_, role, said in own)
        learned = "".join(said for *_, role, said in own if role == "assistant")
        r = found[conv]
        assert r["exact"] and r["n_turns"] == len(own)
        assert r["turns_sha256"] == hashlib.sha256(told.encode()).hexdigest()
        assert (r["loss_chars"], r["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert format_conversations(turns.filter("false")).count() == 0


def test_shards_keep_their_limit(spark, scratch):
    chance = random.Random(4)
    rows = [(i, "x" * chance.choice([0, 10, 200])) for i in range(2000)] + [(5000, "y" * 9000), (5001, None), (None, "z")]
    rows += [(7000, f"same id, other text {i}") for i in range(500)] + [(7001, "same row")] * 900
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, prefix int")
    found = extendible_shards(docs, 5000).toPandas()
    assert len(found) == len(rows)
    sizes = found.groupby("shard_id")["n_bytes"].sum()
    assert (found.groupby("shard_id")["shard_bytes"].first() == sizes).all()
    over = found[found["shard_id"].isin(sizes[sizes > 5000].index)]
    assert set(over["doc_id"]) <= {5000, 7001}
    assert len(sizes) < 4 * sizes.sum() / 5000
    assert extendible_shards(docs.filter("false"), 5000).count() == 0

    unique = docs.filter("doc_id < 100")
    write_shards(unique, extendible_shards(unique, 2000), f"{scratch}/shards")
    assert spark.read.parquet(f"{scratch}/shards").count() == 100
