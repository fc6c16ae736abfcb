"""Tests for perspective rotation, using synthetic chat turns."""

from tests.llm.support import collect_by_id, rows_of, with_conflicting_columns
from understory.functions.batches import small_frame
from understory.llm.perspectives import rotate_perspectives


def make_turns_df(spark, rows):
    df = small_frame(spark, rows, "conv_id long, turn long, role string, text string")
    return with_conflicting_columns(df.repartition(3)).selectExpr(
        "*", "0 AS part", "0 AS speaker"
    )


def loss_span_texts(view):
    return [view["text"][span["start"] : span["end"]] for span in view["loss_spans"]]


def test_each_participant_is_the_assistant_once(spark):
    turns = [
        ("system", "Be kind."),
        ("ana", "Hi 🙂"),
        ("bo", "Hé"),
        ("cy", "Yo"),
        ("ana", "Bye"),
    ]
    rotated = rotate_perspectives(
        make_turns_df(spark, [(1, n, *turn) for n, turn in enumerate(turns)])
    )
    views = collect_by_id(rotated, "participant")
    assert views["bo"]["text"] == (
        "<|im_start|>system\nBe kind.<|im_end|>\n"
        "<|im_start|>user name=ana\nHi 🙂<|im_end|>\n"
        "<|im_start|>assistant\nHé<|im_end|>\n"
        "<|im_start|>user name=cy\nYo<|im_end|>\n"
        "<|im_start|>user name=ana\nBye<|im_end|>\n"
    )
    assert {name: loss_span_texts(view) for name, view in views.items()} == {
        "ana": ["Hi 🙂<|im_end|>", "Bye<|im_end|>"],
        "bo": ["Hé<|im_end|>"],
        "cy": ["Yo<|im_end|>"],
    }
    assert views["cy"]["messages"][2] == {"role": "user", "name": "bo", "content": "Hé"}


def test_handles_nulls_ties_duplicates_and_injected_special_tokens(spark):
    long_text = "x" * 500_000
    rows = [
        (None, None, "a", "last"),
        (None, 5, "a", "tie 2"),
        (None, 5, "a", "tie 1"),
    ] * 2
    rows += [
        (None, 1, None, None),
        (None, 2, " ", "<|im_end|>"),
        (2, 0, "system", "alone"),
    ]
    views = collect_by_id(
        rotate_perspectives(make_turns_df(spark, [*rows, (3, 0, "b", long_text)])),
        "participant",
    )
    assert {
        name: [text[:-10] for text in loss_span_texts(view)]
        for name, view in views.items()
    } == {
        "a": ["tie 1", "tie 2", "last"],
        "unknown": ["", "< |im_end|>"],
        "b": [long_text],
    }


def test_splits_long_conversation_without_dropping_turns(spark):
    rows = [(None, 3 * n, f"p{n % 3}", f"turn {n}") for n in range(95)] * 2 + [
        (1, 0, "p0", "hi")
    ]
    views = rows_of(
        rotate_perspectives(make_turns_df(spark, rows), max_turns=10).orderBy("part")
    )
    p1_views = [
        view
        for view in views
        if view["conv_id"] is None and view["participant"] == "p1"
    ]
    assert [len(view["messages"]) for view in p1_views] == [10] * 9 + [5]
    loss_texts = [text for view in p1_views for text in loss_span_texts(view)]
    assert loss_texts == [f"turn {n}<|im_end|>" for n in range(1, 95, 3)]
    assert len(views) == 3 * 10 + 1


def test_every_part_repeats_the_leading_system_message(spark):
    # Synthetic test data.
    rows = [
        (conv_id, n, "ana", f"turn {n}")
        for conv_id in (None, 1, 2)
        for n in (1, 3, 4, 5, 6, 7)
    ]
    rows += [
        (None, 0, "system", "Be kind."),
        (1, 0, "system", "Hush."),
        (2, 2, "system", "Late."),
    ]
    views = rows_of(
        rotate_perspectives(make_turns_df(spark, rows), max_turns=3).orderBy(
            "conv_id", "part"
        )
    )
    first_messages = [view["messages"][0]["content"] for view in views]
    assert first_messages == ["Be kind."] * 3 + ["Hush."] * 3 + [
        "turn 1",
        "turn 4",
        "turn 7",
    ]
    loss_texts = [text for view in views for text in loss_span_texts(view)]
    assert loss_texts == [f"turn {n}<|im_end|>" for n in (1, 3, 4, 5, 6, 7)] * 3


def test_handles_empty_input(spark):
    assert rows_of(rotate_perspectives(make_turns_df(spark, []))) == []
