"""Tests that sequence packing preserves token order and respects all limits."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    make_documents_df,
    random_text,
    rows_of,
    with_conflicting_columns,
)
from understory.llm.byte_bpe import Encoder
from understory.llm.jobs import BYTE_BPE_FILE
from understory.llm.packing import SequenceLimits, Piece, fill_sequences, pack_examples
from understory.llm.tables import get_tokenizer_path


@pytest.fixture(scope="module")
def encoder():
    return Encoder.load(get_tokenizer_path(BYTE_BPE_FILE))


def reference_token_ids(encoder, text):
    return encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def validate_and_unpack(sequences, limits):
    """Check the sequence limits and return each document's (start, ids, loss tokens) pieces."""
    pieces = defaultdict(list)
    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)
    for sequence in sequences:
        ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        end = 0
        for piece in sequence["pieces"]:
            assert piece["offset"] == end and piece["length"] > 0
            end += piece["length"]
            piece_ids = ids[piece["offset"] : end]
            pieces[piece["doc_id"]].append(
                (piece["start"], piece_ids, piece["loss_tokens"])
            )
        assert end == len(ids) == sequence["n_tokens"] <= limits.tokens
        assert len(sequence["pieces"]) <= limits.segments
        assert sequence["n_loss_tokens"] <= limits.loss_tokens
    return {doc_id: sorted(doc_pieces) for doc_id, doc_pieces in pieces.items()}


@settings(deadline=None)
@given(st.text() | st.text(" \n\t\x1c\xa0　'sdé7中") | st.just("a<|endoftext|>b"))
def test_fast_and_fallback_paths_match_reference_tokenizer(encoder, text):
    assert encoder.fast is not None
    assert encoder.encode(pa.array([text]))[0].tolist() == reference_token_ids(
        encoder, text
    )


def test_splits_documents_to_minimize_padding(spark, encoder):
    rng = random.Random(1)
    limits = SequenceLimits(256, 32, 256, fill_gaps_from=4)
    texts = [
        None,
        "",
        "a" * 300_000,
        " " * 30_000,
        random_text(0, 30_000),
        f"𒀀{random_text(1, 30_000)}",
    ]
    texts += [random_text(seed, rng.randint(1, 150)) for seed in range(300)]
    docs = with_conflicting_columns(make_documents_df(spark, list(enumerate(texts))))
    sequences = rows_of(pack_examples(docs, get_tokenizer_path(BYTE_BPE_FILE), limits))
    pieces = validate_and_unpack(sequences, limits)
    for doc_id, text in enumerate(texts):
        assert [token for _, ids, _ in pieces[doc_id] for token in ids] == [
            *reference_token_ids(encoder, text),
            0,
        ]
    assert (
        np.mean([sequence["n_tokens"] for sequence in sequences]) > 0.99 * limits.tokens
    )


def test_excludes_prompts_from_loss_and_splits_only_oversized_examples(spark, encoder):
    rng = random.Random(2)
    limits = SequenceLimits(tokens=200, segments=4, loss_tokens=70)
    sizes = [(rng.randint(0, 25), rng.randint(0, 30)) for _ in range(200)]
    rows = [
        (n, random_text(n, answer_len), random_text(-n, prompt_len))
        for n, (answer_len, prompt_len) in enumerate(sizes)
    ]
    examples = spark.createDataFrame(rows, "doc_id long, text string, question string")
    packed = pack_examples(
        examples, get_tokenizer_path(BYTE_BPE_FILE), limits, 9, "question"
    )
    pieces = validate_and_unpack(rows_of(packed), limits)
    for doc_id, text, question in rows:
        prompt = reference_token_ids(encoder, question)
        answer = [*reference_token_ids(encoder, text), 9]
        assert [
            token for _, ids, _ in pieces[doc_id] for token in ids
        ] == prompt + answer
        assert sum(loss for *_, loss in pieces[doc_id]) == len(answer)
        assert (len(pieces[doc_id]) == 1) == (
            len(answer) <= 70 and len(prompt + answer) <= 200
        )


def test_dot_product_heuristic_pairs_complementary_examples():
    demands = [(50, 45), (50, 44), (50, 5), (50, 6)]
    examples = [
        Piece(n, size, 0, np.zeros(size), loss)
        for n, (size, loss) in enumerate(demands)
    ]
    sequences = fill_sequences(
        examples, SequenceLimits(tokens=100, segments=3, loss_tokens=50)
    )
    assert [[piece.doc_id for piece in sequence] for sequence in sequences] == [
        [0, 2],
        [1, 3],
    ]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    path = get_tokenizer_path(BYTE_BPE_FILE)
    sequences = rows_of(
        pack_examples(make_documents_df(spark, [(None, None)] * 2), path)
    )
    assert validate_and_unpack(sequences, SequenceLimits()) == {None: [(0, [0], 1)] * 2}
    assert rows_of(pack_examples(make_documents_df(spark, []), path)) == []
