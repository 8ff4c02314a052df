"""Token counts and packing against the tokenizer library on whole texts.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from bundleforge.llm.packing import harmonic_cuts, pack_documents, packed_sequences
from bundleforge.llm.subwords import SubwordEncoder
from bundleforge.llm.token_counts import count_tokens

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
PARTS = [" ", "  ", "\n", "a", "Word", "é", "É.", " the", "漢字", "😀", "\t", "́", "12", "'s", "'", "<|endoftext|>", ".", ",",
         "\x1c", "\xa0", "\u0085", "　", "\x00", "ß", "×.", "İ", "\r\n", "end)", "<|startoftext|>"]


def path_of(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", FILES)
def test_pieces_have_the_tokens_of_the_whole_text(name):
    chance = random.Random(5)
    texts = ["", "x" * 3000, *("".join(chance.choices(PARTS, k=chance.randint(1, 25))) for _ in range(3000))]
    with open(path_of(name), encoding="utf-8") as file:
        spec = file.read()
    expected = [e.ids for e in Tokenizer.from_str(spec).encode_batch(texts, add_special_tokens=False)]
    encoder = SubwordEncoder(spec, remembered=500)
    ids, first = encoder.ids(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:], strict=True)] == expected
    assert encoder.counts(pa.array(texts)).tolist() == [len(e) for e in expected]


def made_up_documents(spark):
    chance = random.Random(3)
    rows = [(i, " ".join(chance.choices(["alpha", "beta,", "Gamma", "é", "\n"], k=chance.choice([1, 5, 300, 9000]))), "x")
            for i in range(60)]
    rows += [(60, None, None), (61, "", "x"), (62, "twice", "x"), (62, "twice", "x"), (None, "no id", "x")]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, length string")


def test_token_counts(spark):
    rows, docs = made_up_documents(spark)
    known = Tokenizer.from_file(path_of(FILES[1]))
    expected = sorted((str(i), len((t or "").encode()), len(known.encode(t or "", add_special_tokens=False).ids)) for i, t, _ in rows)
    found = count_tokens(docs, path_of(FILES[1]), batch_bytes=5000).collect()
    assert sorted((str(r["doc_id"]), r["n_bytes"], r["n_tokens"]) for r in found) == expected
    assert count_tokens(docs.filter("doc_id < 0"), path_of(FILES[1])).count() == 0


def test_cuts_cover_a_document_in_few_pieces():
    for length in range(1, 9000):
        pieces = harmonic_cuts(length, 4096)
        assert sum(pieces) == length and min(pieces) > 0
        assert len(pieces) <= length // 4096 + 5


def test_packed_documents_hold_every_token_once(spark):
    rows, docs = made_up_documents(spark)
    known = Tokenizer.from_file(path_of(FILES[0]))
    ids = {i: [*known.encode(t or "", add_special_tokens=False).ids, 2] for i, t, _ in rows}
    found = pack_documents(docs, path_of(FILES[0])).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        own = ids[r["doc_id"]]
        assert r["doc_tokens"] == len(own)
        assert r["ids_crc32"] == zlib.crc32(np.array(own[r["start"]:r["start"] + r["length"]], "<u4").tobytes())
        pieces[r["doc_id"]].append((r["start"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(pieces) == set(ids)
    for doc_id, parts in pieces.items():
        copies = 2 if doc_id == 62 else 1
        assert sum(n for _, n in parts) == copies * len(ids[doc_id])
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096
    used = sum(r["length"] for r in found)
    assert used > 0.97 * 4096 * (len(sequences) - 1)
    assert pack_documents(docs.filter("doc_id < 0"), path_of(FILES[0])).count() == 0


@pytest.mark.parametrize("partitions", [1, 40])
def test_sequences_hold_the_ids_of_their_pieces(spark, partitions):
    rows, docs = made_up_documents(spark)
    known = Tokenizer.from_file(path_of(FILES[0]))
    ids = {i: [*known.encode(t or "", add_special_tokens=False).ids, 2] for i, t, _ in rows}
    sequences = packed_sequences(docs.repartition(partitions), path_of(FILES[0]), capacity=256).collect()
    assert len({s["sequence_id"] for s in sequences}) == len(sequences)
    held = Counter()
    for s in sequences:
        own = np.frombuffer(s["input_ids"], "<u4").tolist()
        assert len(own) <= 256 and sum(p["length"] for p in s["pieces"]) == len(own)
        for p in s["pieces"]:
            assert own[p["offset"]:p["offset"] + p["length"]] == ids[p["id"]][p["start"]:p["start"] + p["length"]]
            held[p["id"]] += p["length"]
    assert held == {i: len(own) * (2 if i == 62 else 1) for i, own in ids.items()}
    assert sum(held.values()) > 0.95 * 256 * (len(sequences) - 2)


def test_last_stage_returns_the_tokens_of_all_documents(spark):
    rows, docs = made_up_documents(spark)
    known = Tokenizer.from_file(path_of(FILES[0]))
    expected = Counter(i for _, t, _ in rows for i in [*known.encode(t or "", add_special_tokens=False).ids, 2])
    sequences = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert Counter(i for s in sequences for i in np.frombuffer(s["input_ids"], "<u4").tolist()) == expected
    assert max(len(s["input_ids"]) for s in sequences) == 4 * 4096
