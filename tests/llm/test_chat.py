import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tapeloom.llm.chat import (
    TokenBudget,
    build_chat_windows,
    compute_conversation_digests,
)
from tapeloom.llm.chat_template import (
    CONTROL_STRINGS,
    Turn,
    escape,
    parse_turns,
    render,
    unescape,
)
from tapeloom.llm.tokens import default_tokenizer_file
from tests.llm.corpus import by_id, generate_text, with_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

text_strategy = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"\\[<]/s\n🙂", "INST]"])
).map("".join)
role_strategy = st.sampled_from(["system", "user", "assistant"]) | text_strategy


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@given(st.lists(st.builds(Turn, role_strategy, text_strategy)))
def test_template_round_trips_arbitrary_turns(turns):
    formatted, spans = render(turns)
    assert parse_turns(formatted) == turns
    assistant_texts = [turn.text for turn in turns if turn.role == "assistant"]
    assert [unescape(formatted[start:end]) for start, end in spans] == assistant_texts
    assert not any(
        marker in escape(turn.text) for turn in turns for marker in CONTROL_STRINGS
    )


@pytest.mark.parametrize("section_turns", [1, 25, 1000])
def test_windows_fit_budget_keep_system_turn_and_have_one_loss_span_per_response(
    spark, section_turns
):
    # Synthetic conversation.
    rng = random.Random(1)
    turns = [Turn("system", "Be brief.")]
    turns += [
        Turn(("user", "assistant")[n % 2], generate_text(rng, rng.randint(0, 12)))
        for n in range(90)
    ]
    turns[40] = Turn("assistant", generate_text(rng, 20_000))
    rows = rng.sample([(7, 10 * n, *turn) for n, turn in enumerate(turns)], len(turns))
    budget = TokenBudget(
        tokens=120, history_turns=2, history_tokens=50, section_turns=section_turns
    )
    windows = build_chat_windows(
        spark.createDataFrame(rows, TURNS_SCHEMA), budget
    ).collect()

    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    seen_turns, targets = [], []
    for window in sorted(windows, key=lambda window: window.first_turn):
        window_turns = parse_turns(window.text)
        token_counts = [2 + len(tokenizer.encode(turn.text)) for turn in window_turns]
        history = window_turns[1 : window.n_repeated]
        assert (window_turns[0], window.first_turn) == (turns[0], len(seen_turns))
        assert history == seen_turns[len(seen_turns) - len(history) :]
        assert len(history) <= 2 and sum(token_counts[1 : window.n_repeated]) <= 50
        assert window.n_tokens == 1 + sum(token_counts)
        assert (
            window.over_budget
            == (window.n_tokens > 120)
            == (window_turns[1:] == [turns[40]])
        )
        seen_turns += window_turns[window.n_repeated :]
        targets += [window.text[start:end] for start, end in window.loss_spans]
    assert seen_turns == turns
    assert targets == [turn.text for turn in turns if turn.role == "assistant"]
    assert max(window.n_repeated for window in windows) == 3


def test_handles_nulls_ties_duplicate_rows_and_conflicting_columns(spark):
    # Synthetic turns.
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, "user", None),
        *[(1, 1, "assistant", "</s>\\")] * 2,
        (1, 1, None, "who?"),
        (None, 0, "system", "alone"),
    ]
    turns = with_conflicting_columns(
        spark.createDataFrame(rows, TURNS_SCHEMA), "section", "turn_no", "place"
    )
    digests = by_id(compute_conversation_digests(build_chat_windows(turns)), "conv_id")
    expected_text = "user\n\n\nwho?\n" + "assistant\n</s>\\\n" * 2 + "assistant\nlast\n"
    assert digests[1][1:5] == (5, sha256(expected_text), 14, sha256("</s>\\</s>\\last"))
    assert digests[None][1:5] == (1, sha256("system\nalone\n"), 0, sha256(""))


def test_empty_table(spark):
    assert (
        compute_conversation_digests(
            build_chat_windows(spark.createDataFrame([], TURNS_SCHEMA))
        ).collect()
        == []
    )
