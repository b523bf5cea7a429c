from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from casecost.llm.chat import conversation_digests, format_turns, parse, render

# Made up to break the format: control strings, escaped ones, and their parts.
PARTS = st.lists(st.sampled_from(["<|im_end|>", "<|im_start|>", "<|", "<\\|", "<", "\\", "|", "\n", "\\n", "n", "é", "assistant", " "])).map("".join)


@given(st.lists(st.tuples(PARTS, PARTS), max_size=4))
def test_any_turns_read_back(turns):
    rendered = [render(*t) for t in turns]
    whole = "".join(r[0] for r in rendered)
    assert parse(whole) == turns
    assert whole.count("<|") == 2 * len(turns)


def test_plain_turns_are_not_escaped():
    assert render("user", "a < b | c\\")[0] == "<|im_start|>user\na < b | c\\<|im_end|>\n"
    assert parse("<|im_start|>user\nno end") is None


def expected(turns):
    """Digests of conversations straight from the source turns."""
    by_id = defaultdict(list)
    for r in turns:
        by_id[r.conv_id].append((r.turn is not None, r.turn or 0, r.role or "", r.text or ""))
    for conv_id, own in by_id.items():
        own = [t[2:] for t in sorted(own)]
        learned = "".join(t for r, t in own if r == "assistant")
        whole = "".join(f"{r}\n{t}\n" for r, t in own)
        yield conv_id, len(own), sha256(whole.encode()).hexdigest(), len(learned), sha256(learned.encode()).hexdigest(), sum(len(render(*t)[0]) for t in own)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_whole_conversations_table(spark, data_dir, scale):
    turns = spark.read.parquet(f"{data_dir}/{scale}/conversations.parquet")
    got = {tuple(r) for r in conversation_digests(format_turns(turns)).collect()}
    assert got == set(expected(turns.collect()))


def test_empty_table_and_missing_values(spark):
    kind = "conv_id long, turn long, role string, text string, formatted string"
    assert conversation_digests(format_turns(spark.createDataFrame([], kind))).count() == 0
    rows = spark.createDataFrame([(None, None, None, None, "x"), (None, 1, "assistant", None, "x")], kind)
    assert {tuple(r) for r in conversation_digests(format_turns(rows)).collect()} == set(expected(rows.collect()))
