"""Tests for chat formatting. All conversations are synthetic."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from starcask.llm.chat import (
    Turn,
    format_conversations,
    render_with_spans,
    marked_turns,
    parse_marked_turns,
    unescape,
)
from starcask.llm.queries import compute_chat_digests
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import with_colliding_columns
from tests.tables import make_df

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
TEXT_FRAGMENTS = (
    r"<s> </s> [INST] [/INST] [ROLE] [/ROLE] < [ \ / s> ROLE] A B 😀".split() + ["\n"]
)
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=6).map("".join)
CONVERSATION = [
    Turn("user", "q"),
    Turn("assistant", "(hm)a1"),
    Turn("user", "q2"),
    Turn("assistant", "a2"),
]


def extract_loss_texts(examples):
    return [
        [formatted[start:end] for *_, start, end, in_loss in spans if in_loss]
        for formatted, _, spans in examples
    ]


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.builds(Turn, st.just("assistant") | ADVERSARIAL_TEXTS, ADVERSARIAL_TEXTS),
        min_size=1,
        max_size=5,
    )
)
def test_arbitrary_turns_round_trip(turns):
    ((formatted, rewritten, spans),) = render_with_spans(
        turns, marked_turns, ["assistant"]
    )
    assert parse_marked_turns(formatted) == turns and not rewritten
    assert formatted.count("</s>") == len(turns) and "[INST]" not in formatted
    assert [formatted[span[1] : span[2]] for span in spans] == [
        marked_turns([t]) for t in turns
    ]
    assert [unescape(formatted[span[3] : span[4]]) for span in spans] == [
        t.text for t in turns
    ]


def test_finds_loss_spans_with_custom_template():
    def template(turns):
        return "BEGIN" + "".join(
            f"#{n} {t.role}: {t.text.upper()};" for n, t in enumerate(turns)
        )

    assert extract_loss_texts(
        render_with_spans(CONVERSATION, template, ["assistant"])
    ) == [["(HM)A1", "A2"]]


def test_rewritten_history_starts_a_new_example():
    def rewriting_template(turns):
        history = [Turn(role, text.removeprefix("(hm)")) for role, text in turns[:-1]]
        return marked_turns([*history, turns[-1]])

    examples = list(render_with_spans(CONVERSATION, rewriting_template, ["assistant"]))
    assert [rewritten for _, rewritten, _ in examples] == [False, True]
    assert extract_loss_texts(examples) == [["(hm)a1"], ["a2"]]
    assert examples[-1][0] == rewriting_template(CONVERSATION)


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 2, None, None),
        (1, -1, "b", "x"),
        (1, -1, "a", "y"),
    ]
    rows += [(1, -1, "a", "y"), (None, 0, "user", "z" * 1_000_000)]
    turns_df = with_colliding_columns(
        make_df(spark, TURN_SCHEMA, rows), "section", "formatted"
    )
    parsed_turns = {}
    for row in format_conversations(turns_df).orderBy("section", "part").collect():
        parsed_turns.setdefault(row.conv_id, []).extend(
            parse_marked_turns(row.formatted)
        )
    assert parsed_turns[1] == [
        ("a", "y"),
        ("a", "y"),
        ("b", "x"),
        ("", ""),
        ("user", "last"),
    ]
    assert parsed_turns[None] == [rows[-1][2:]]
    assert compute_chat_digests(turns_df.limit(0)).collect() == []


def test_splits_examples_by_turn_count_not_turn_number(spark):
    turn_numbers = {
        1: [-70, 5, 10**12, None],
        2: [3, 4, 5, 6],
        None: [*range(0, 900, 100), None],
    }
    rows = [
        (conv_id, turn, "user", str(turn))
        for conv_id in turn_numbers
        for turn in turn_numbers[conv_id]
    ]
    examples_df = format_conversations(
        make_df(spark, TURN_SCHEMA, rows).repartition(3), max_turns=4
    )
    assert {
        (row.conv_id, row.section): " ".join(
            turn.text for turn in parse_marked_turns(row.formatted)
        )
        for row in examples_df.collect()
    } == {
        (1, 0): "-70 5 1000000000000 None",
        (2, 0): "3 4 5 6",
        (None, 0): "0 100 200 300",
        (None, 1): "400 500 600 700",
        (None, 2): "800 None",
    }


def test_long_conversation_is_chunked_without_data_loss(spark):
    messages = [("assistant" if n % 2 else "user", f"{n:04}") for n in range(1_000)]
    tied_messages = sorted(messages)
    rows = [(1, n, *turn) for n, turn in enumerate(messages)] + [
        (2, 0, *turn) for turn in tied_messages
    ]
    turns_df = make_df(spark, TURN_SCHEMA, rows).repartition(4)
    assert collect_sorted_rows(
        format_conversations(turns_df).selectExpr("max(size(spans))")
    ) == [(64,)]

    def compute_digest(texts):
        return hashlib.sha256("".join(texts).encode()).hexdigest()

    def build_expected(turns):
        loss_digest = compute_digest(
            text for role, text in turns if role == "assistant"
        )
        total_length = len(marked_turns(turns))
        return (
            1_000,
            compute_digest(f"{role}\n{text}\n" for role, text in turns),
            2_000,
            loss_digest,
            total_length,
        )

    assert collect_sorted_rows(compute_chat_digests(turns_df)) == [
        (1, *build_expected(messages)),
        (2, *build_expected(tied_messages)),
    ]
