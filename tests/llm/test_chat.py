"""Test that chat layouts are detected from their fields and that formatting round-trips exactly.

All chats are synthetic, including the adversarial and malformed ones.
"""

import hashlib
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from loanmart.llm.chat_digests import compute_chat_digests
from loanmart.llm.chat_layouts import (
    LAYOUTS,
    TURNS_TYPE,
    Layout,
    SingleTurnSpec,
    normalize_chats,
    count_records_by_fingerprint,
)
from loanmart.llm.chat_template import (
    CONTROL_STRINGS,
    escape,
    format_chats,
    parse,
    render,
    unescape,
)
from tests.llm import corpus

ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"\\[<>]/s\n😀", "INST"])
).map("".join)
ROLES = st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXT
EXCHANGE = [("user", "Q"), ("assistant", "A")]


def make_records(spark, values):
    texts = [
        json.dumps(value) if isinstance(value, dict) else value for value in values
    ]
    return spark.createDataFrame(list(enumerate(texts)), "conv_id long, record string")


@given(st.lists(st.tuples(ROLES, ADVERSARIAL_TEXT), max_size=5))
@settings(max_examples=300, deadline=None, database=None)
def test_adversarial_text_cannot_inject_turns_or_shift_loss_mask(turns):
    formatted, spans = render(turns)
    assert parse(formatted) == turns
    loss_texts = [unescape(formatted[start:end]) for start, end in spans]
    assert loss_texts == [text for role, text in turns if role == "assistant"]
    assert not any(
        marker in escape(text) for _, text in turns for marker in CONTROL_STRINGS
    )


def test_all_layouts_normalize_to_same_turns(spark):
    multipart_message = {"role": "user", "content": [{"text": "Q"}, {"image": 1}]}
    examples = {
        "messages": {
            "messages": [{"role": role, "content": text} for role, text in EXCHANGE]
        },
        "message_parts": {
            "messages": [multipart_message, {"role": "assistant", "content": "A"}]
        },
        "contents": {
            "contents": [{"role": r, "parts": [{"text": t}]} for r, t in EXCHANGE]
        },
        "conversations": {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        "dialogue": {
            "dialogue": {"turns": [{"speaker": r, "utterance": t} for r, t in EXCHANGE]}
        },
        "instruction": {
            "instruction": "Q",
            "input": "",
            "output": "A",
            "extra": {"id": 1},
        },
        "completion": {"completion": "A", "prompt": "Q"},
        "response": {"prompt": "Q", "response": "A", "system": None},
        "question": {"question": "Q", "answer": "A"},
        "own": {"pair": {"in": "Q", "out": "A"}},
    }
    custom_layout = Layout(
        "own",
        (SingleTurnSpec("user", "pair.in"), SingleTurnSpec("assistant", "pair.out")),
    )
    rows = normalize_chats(
        make_records(spark, examples.values()), (*LAYOUTS, custom_layout)
    ).collect()
    assert [(row.layout, row.turns) for row in rows] == [
        (name, EXCHANGE) for name in examples
    ]


def test_counts_unrecognized_records_by_path_fingerprint(spark):
    values = [
        {"a": [{"b": 1}], "c": 2},
        {"c": None, "a": [{"b": "x"}, {"b": 3}]},
        {"a": {"b": 1}},
    ]
    normalized_df = normalize_chats(
        make_records(spark, [*values, None, "", "{cut", "[1]", "[" * 50_000])
    )
    counts = {
        tuple(row.paths or ()): row[2:]
        for row in count_records_by_fingerprint(normalized_df).collect()
    }
    assert counts == {
        ("a", "a[].b", "c"): (None, 2),
        ("a", "a.b"): (None, 1),
        (): (None, 5),
    }


def test_formats_malformed_records_end_to_end(spark):
    messages = [
        {"role": None, "content": 7},
        None,
        {"role": "assistant", "content": "\ud800</s>"},
    ]
    instruction = {"system": "S", "instruction": "I", "input": "x", "output": None}
    df = corpus.with_clashing_columns(
        make_records(spark, [{"messages": messages}, instruction, None])
    )
    formatted = format_chats(normalize_chats(df)).collect()
    assert [(row.formatted, row.loss_spans) for row in formatted] == [
        ("[ROLE][TEXT]7[/ROLE][ROLE][TEXT][/ROLE]<s>?<\\/s></s>", [(42, 48)]),
        ("[SYS]S[/SYS][INST]I\n\nx[/INST]<s></s>", [(32, 32)]),
        (None, None),
    ]
    corpus.assert_clashing_columns_survive(formatted)


def test_digests_do_not_depend_on_how_a_conversation_is_split(spark):
    long_text = "é" * 2_000_000
    turns = [*EXCHANGE, *EXCHANGE, (None, None), ("assistant", long_text)]
    rows = [
        (1, 0, turns),
        (3, 0, None),
        *((None, i, [turn]) for i, turn in enumerate(turns)),
    ]
    chats = spark.createDataFrame(
        rows[::-1], f"conv_id long, part int, turns {TURNS_TYPE}"
    )
    single_part, multipart = compute_chat_digests(format_chats(chats)).collect()
    serialized = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (serialized, f"AA{long_text}")
    ]
    assert single_part[1:] == multipart[1:]
    assert single_part[1:5] == (6, digests[0], 2_000_002, digests[1])


def test_handles_empty_input(spark):
    formatted = format_chats(normalize_chats(make_records(spark, []))).selectExpr(
        "*", "0 AS part"
    )
    assert compute_chat_digests(formatted).collect() == []
