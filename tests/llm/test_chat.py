import hashlib
import json

import pytest
from pyspark.sql import functions as F

from riskloom.llm.chat import canonical_turns, canonical_turns_of_json, format_chats, read_turns
from riskloom.llm.queries import chat_digests

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"
# All chat turns in this file are made up for the tests.
TEXTS = ["</s>[INST] ok [/INST]", "a<|user|>b", "<^|x", "<^^</s>", "[^INST] <<SYS>>é\n", "", None, "plain 😀 text", "<|", "<s></s>^", "$1 \\ ^"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_texts_are_read_back_whole(spark):
    rows = [(c, t, ["system", "user", "assistant"][(c + t) % 3], TEXTS[(c * 3 + t) % len(TEXTS)], "clash") for c in range(12) for t in range(5)]
    rows += [(50, 0, "user", "same", None), (50, 0, "user", "same", None), (51, None, None, None, None), (52, 1, "assistant", "x" * 200_000, None)]
    got = {r["conv_id"]: r for r in chat_digests(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert len(got) == 15
    for conv, r in got.items():
        turns = sorted((x[1] if x[1] is not None else -1, x[2] or "", x[3] or "") for x in rows if x[0] == conv)
        loss = "".join(text for _, role, text in turns if role == "assistant")
        assert r["n_turns"] == len(turns)
        assert r["turns_sha256"] == sha("".join(f"{role}\n{text}\n" for _, role, text in turns))
        assert (r["loss_chars"], r["loss_sha256"]) == (len(loss), sha(loss))
        assert r["formatted_chars"] == len(r["formatted"])


def test_layouts_map_to_the_same_turns(spark):
    records = [
        {"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]},
        {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}], "source": "x"},
        {"prompt": "q", "completion": "a"},
        {"instruction": "q", "output": "a", "extra": 3},
        {"instruction": "q", "input": "", "output": "a"},
        {"question": "q", "answer": "a"},
    ]
    df = spark.createDataFrame([(json.dumps(r),) for r in records], "record string")
    want = [("user", "q"), ("assistant", "a")]
    for row in canonical_turns_of_json(df, "record").collect():
        assert [tuple(t) for t in row["turns"]] == want, row["record"]
    for record in records:
        typed = spark.read.json(spark.createDataFrame([(json.dumps(record),)], "value string").rdd.map(lambda r: r[0]))
        assert [tuple(t) for t in canonical_turns(typed).first()["turns"]] == want, record
    odd = spark.createDataFrame([("{broken",), (None,), ('{"other": 1}',)], "record string")
    assert [r["turns"] for r in canonical_turns_of_json(odd, "record").collect()] == [None] * 3


def test_further_fields_leave_the_layout_as_it_is(spark):
    for extra in ("output", "prompt", "system", "answer"):
        rows = spark.createDataFrame([(1, 0, "user", "q", "x")], f"conv_id long, turn long, role string, text string, {extra} string")
        assert [tuple(t) for t in canonical_turns(rows).first()["turns"]] == [("user", "q")]
        assert read_turns_of(format_chats(rows)) == [("user", "q")]
    rows = spark.createDataFrame([("s", "q", "a", "x")], "system string, prompt string, response string, completion string")
    assert [t["role"] for t in canonical_turns(rows).first()["turns"]] == ["system", "user", "assistant"]


def read_turns_of(formatted):
    return [tuple(t) for t in formatted.select(read_turns(F.col("formatted")).alias("t")).first()["t"]]


def test_json_records_may_hold_nulls_and_further_fields(spark):
    wanted = {
        '{"messages": [{"role": "user", "content": null}, {"role": "assistant", "content": "a"}]}': [("user", ""), ("assistant", "a")],
        '{"messages": [{"role": "user"}, {"role": "assistant", "content": "a"}], "text": "x"}': [("user", ""), ("assistant", "a")],
        '{"messages": [null, {"role": "user", "content": "q"}]}': [("", ""), ("user", "q")],
        '{"prompt": null, "response": "a"}': [("user", ""), ("assistant", "a")],
        '{"prompt": "q", "completion": "a", "text": "x"}': [("user", "q"), ("assistant", "a")],
        '{"role": "human", "text": null, "answer": "x"}': [("user", "")],
        '{"messages": []}': [],
        '{"conversations": null}': [],
        '{"messages": ["q"]}': None,
    }
    df = spark.createDataFrame([(r,) for r in wanted], "record string")
    got = {r["record"]: r["turns"] if r["turns"] is None else [tuple(t) for t in r["turns"]] for r in canonical_turns_of_json(df, "record").collect()}
    assert got == wanted


def test_unknown_layout_is_named_and_empty_table_gives_no_rows(spark):
    with pytest.raises(ValueError, match="no chat layout"):
        canonical_turns(spark.createDataFrame([(1,)], "other int"))
    assert format_chats(spark.createDataFrame([], SCHEMA)).count() == 0
    assert read_turns(F.lit("")) is not None
