import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from casecost.llm.packing import Limits, WordTokenizer, pack, packed_documents
from casecost.llm.words import texts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

#: Texts made up for the test, with odd characters and spacing.
ODD = [None, "", " \n", "Don't stop!!  Über-Größe x 3.14", "é 　 İI ß ŉ", "they'll've 'tis", "\x00a\x1fb \x85 c", "漢字かな 😀👍🏽", "x" * 5000]


def expected_ids(values):
    whole = Tokenizer.from_file(FILE).encode_batch([v or "" for v in values], add_special_tokens=False)
    return [[*e.ids, 2] for e in whole]


def test_word_by_word_ids_are_those_of_the_whole_text(spark, data_dir):
    values = ODD + [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    for most_words in (10**6, 300):
        words, got = WordTokenizer(FILE, most_words), []
        for part in texts(pa.array(values), 1 << 16):
            ids, bounds = words.encode(part)
            got += [[*ids[a:b].tolist(), 2] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        assert got == expected_ids(values)


def check(rows, ids, limits, loss_from):
    """Each id in one piece; sequences gapless and within their limits. Returns the share of padding."""
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, expected in enumerate(ids):
        at = 0
        for r in sorted(by_doc.pop(i), key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(expected))
            assert np.frombuffer(r.token_ids, "<u4").tolist() == expected[at : at + r.length]
            at += r.length
        assert at == len(expected)
    assert not by_doc
    padding = 0
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at and r.length > 0
            at += r.length
        assert at <= limits.tokens and len(pieces) <= limits.segments
        assert sum(max(0, r.start + r.length - max(r.start, loss_from[r.doc_id])) for r in pieces) <= limits.loss_tokens
        padding += 0 if at & (at - 1) == 0 else limits.tokens - at
    return padding / sum(map(len, ids))


@pytest.mark.parametrize("limits", [Limits(64, 256, 64), Limits(100, 3, 100), Limits(64, 8, 20), Limits(1, 1, 1)])
def test_limits_hold_together(spark, limits):
    rng = random.Random(2)
    values = ODD + [" ".join(rng.choice(["the", "of", "word", "thing."]) for _ in range(rng.randrange(90))) for _ in range(300)]
    loss = [rng.randrange(40) for _ in values]
    docs = spark.createDataFrame([(i, t, f) for i, (t, f) in enumerate(zip(values, loss, strict=True))], "doc_id long, text string, length long")
    rows = pack(docs.repartition(3), FILE, loss_from="length", limits=limits).collect()
    share = check(rows, expected_ids(values), limits, loss)
    if limits.segments >= 256:
        assert share < 0.02


@pytest.mark.parametrize("words", [(0, 3), (0, 20), (11, 12)])
def test_very_short_texts_need_no_padding(spark, words):
    rng = random.Random(6)
    values = [" ".join(["word"] * rng.randrange(*words)) for _ in range(12_000)]
    rows = pack(spark.createDataFrame(list(enumerate(values)), "doc_id long, text string").repartition(2), FILE).collect()
    assert check(rows, expected_ids(values), Limits(), [0] * len(values)) < 0.02


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0


def test_whole_documents_table(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{source}/documents.parquet").collect()]
    ids = dict(zip((i for i, _ in docs), expected_ids([t for _, t in docs]), strict=True))
    rows = packed_documents(spark, source).collect()
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4").tobytes())
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))
    lengths = defaultdict(int)
    for r in rows:
        lengths[r.sequence_id] += r.length
    assert sum(4096 - n for n in lengths.values() if n & (n - 1)) < 0.002 * sum(lengths.values())
