import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from casecost.llm.best_fit import TOKENIZER_FILE, SpacedTokenizer, _pieces, best_fit, pack_whole, packed_whole_documents
from casecost.llm.words import texts

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), TOKENIZER_FILE)
needs_tokenizer = pytest.mark.skipif(not os.path.exists(FILE), reason="needs TOKENIZER_DIR")


def one_by_one(lengths, tokens):
    """Room left in each sequence after best-fit decreasing, piece by piece."""
    rooms = []
    for n in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= n]
        rooms.remove(min(fits)) if fits else None
        rooms.append((min(fits) if fits else tokens) - n)
    return sorted(rooms)


@pytest.mark.parametrize("seed", range(40))
def test_plan_equals_best_fit_of_single_pieces(seed):
    rng = random.Random(seed)
    tokens = rng.choice((7, 20, 64))
    counts = {n: rng.choice((1, 2, 9, 40)) for n in rng.sample(range(1, tokens + 1), min(tokens, rng.randrange(1, 15)))}
    filled = defaultdict(list)
    for p in best_fit(counts, tokens):
        for k in range(p.pieces):
            filled[p.sequence_id + k // p.each].append((p.place + k % p.each * p.length, p.length))
        counts[p.length] -= p.pieces
    assert not any(counts.values())
    for pieces in filled.values():
        assert all(a + n == b for (a, n), (b, _) in zip([(0, 0), *sorted(pieces)], [*sorted(pieces), (sum(n for _, n in pieces), 0)], strict=True))
    lengths = [n for pieces in filled.values() for _, n in pieces]
    assert sorted(tokens - sum(n for _, n in pieces) for pieces in filled.values()) == one_by_one(lengths, tokens)


@needs_tokenizer
def test_ids_are_the_tokenizers():
    """Texts made up of what the split pattern treats differently."""
    rng = random.Random(2)
    parts = ["a", "ll", "'s", "'", ",", "12", " ", " ", "\n", "\t", "é", "\x1c", " ", "　", "日", "\U0001f600"]
    made = ["", *("".join(rng.choice(parts) for _ in range(rng.randrange(14))) for _ in range(4000))]
    got = []
    for part in texts(pa.array(made)):
        ids, bounds = SpacedTokenizer(FILE).encode(part)
        got += [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    assert got == [e.ids for e in Tokenizer.from_file(FILE).encode_batch(made, add_special_tokens=False)]


def check_pieces(rows, docs, tokens=2048):
    """Every id once and in order, only long texts cut, sequences gapless."""
    encode = Tokenizer.from_file(FILE)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(docs)
    for name, text in docs.items():
        ids = [*encode.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted(pieces[name], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(-(-len(ids) // tokens)))
        assert [r.length for r in own[1:]] == [tokens] * (len(own) - 1)
        for r, start in zip(own, np.cumsum([0, *(r.length for r in own)]), strict=False):
            assert r.start == start and r.ids_crc32 == crc32(np.array(ids[start : start + r.length], "<u4").tobytes())
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= tokens
    return sequences


@needs_tokenizer
def test_whole_documents_table(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{source}/documents.parquet").collect()}
    rows = packed_whole_documents(spark, source, os.path.dirname(FILE)).collect()
    assert len(check_pieces(rows, docs)) <= 1.01 * sum(r.length for r in rows) / 2048 + 1


@needs_tokenizer
def test_odd_texts(spark):
    """Texts made up for the test: missing, empty, repeated and very long; and a column named like one of the plan's."""
    rows = [(1, None, 5), (2, "", 5), (3, "word " * 200_000, 5), *((i, "the same few words", 5) for i in range(4, 900))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rank int").repartition(5)
    got = pack_whole(docs, FILE).selectExpr("*", "crc32(token_ids) as ids_crc32").collect()
    check_pieces(got, {i: t for i, t, _ in rows})
    assert pack_whole(docs.filter("doc_id < 0"), FILE).count() == 0


@needs_tokenizer
def test_stored_ids_take_two_bytes_where_they_fit(spark):
    """Texts made up for the test; one ends with an id that needs more than two bytes."""
    docs = spark.createDataFrame([(1, "a few words of text"), (2, None), (3, "word " * 5000)], "doc_id long, text string")
    for end_id, width in ((0, 2), (70_000, 4)):
        last = _pieces(docs, FILE, "doc_id", "text", 2048, end_id).groupBy("doc_id").agg({"piece": "max"}).toDF("doc_id", "piece")
        stored = _pieces(docs, FILE, "doc_id", "text", 2048, end_id).join(last, ["doc_id", "piece"]).collect()
        assert [len(r.token_ids) for r in stored] == [width * r.length for r in stored]
        ends = {r.doc_id: r.token_ids[-4:] for r in pack_whole(docs, FILE, end_id=end_id).join(last, ["doc_id", "piece"]).collect()}
        assert ends == dict.fromkeys((1, 2, 3), end_id.to_bytes(4, "little"))
