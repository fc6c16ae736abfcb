"""Tests that chunked encoding matches SentencePiece run on the full text."""

import itertools
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    make_documents_df,
    random_text,
    rows_of,
    with_conflicting_columns,
)
from understory.functions.batches import small_frame
from understory.llm.jobs import SENTENCEPIECE_FILE
from understory.llm.max_plus import best_path_states
from understory.llm.piece_lattice import PieceLattice
from understory.llm.sentence_pieces import PieceCodec
from understory.llm.tables import get_tokenizer_path

# Appending this to a serialized model sets its type to unigram without changing its pieces or scores.
UNIGRAM_MODEL_OVERRIDE = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(model_file=get_tokenizer_path(SENTENCEPIECE_FILE))


def edge_case_texts():
    """Return prose plus texts that have no token boundary shared by all lattice paths."""
    rng = random.Random(1)
    random_texts = (
        "".join(rng.choices(alphabet, k=1_500))
        for alphabet in ("ab", "the in", "é𒀀中\n x")
    )
    return [
        None,
        "",
        " a",
        random_text(1, 900),
        "a" * 2_001,
        "b" + "an" * 700,
        f"x{' ' * 333}y",
        *random_texts,
    ]


@pytest.mark.parametrize("chunk_chars", [37, 200])
def test_chunked_encoding_matches_full_text_and_round_trips(spark, model, chunk_chars):
    codec = PieceCodec(spark, get_tokenizer_path(SENTENCEPIECE_FILE), chunk_chars)
    encoded = codec.encode(make_documents_df(spark, list(enumerate(edge_case_texts()))))
    actual = rows_of(
        encoded.withColumn("decoded", codec.decode("ids")).orderBy("doc_id")
    )
    assert [row["ids"] for row in actual] == [
        model.encode(text or "") for text in edge_case_texts()
    ]
    assert [row["decoded"] for row in actual] == [
        text or "" for text in edge_case_texts()
    ]


def test_unigram_encoding_finds_an_optimal_path(spark, model, tmp_path):
    path = tmp_path / "unigram.model"
    path.write_bytes(model.serialized_model_proto() + UNIGRAM_MODEL_OVERRIDE)
    lattice = PieceLattice.load(str(path))
    texts = [random_text(1, 200), "a" * 401, "é𒀀中\nab" * 50]
    encoded = PieceCodec(spark, str(path), 41).encode(
        make_documents_df(spark, list(enumerate(texts)))
    )
    for row in rows_of(encoded):
        best_score = lattice.scores[lattice.model.encode(row["text"])].sum()
        assert lattice.scores[row["ids"]].sum() == best_score
        assert model.decode(row["ids"]) == row["text"]


def test_handles_long_texts_null_ids_duplicates_and_conflicting_columns(spark, model):
    long_text = random_text(1, 60_000)
    other_text = random_text(2, 4_000)
    rows = [
        (1, long_text),
        (1, long_text),
        (1, other_text),
        (None, other_text),
        (2, "short"),
        (2, "short"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows)).selectExpr(
        "0 AS ids", "*"
    )
    codec = PieceCodec(spark, get_tokenizer_path(SENTENCEPIECE_FILE))
    actual = rows_of(codec.encode(docs))
    assert len(actual) == len(rows) and all(
        row["ids"] == model.encode(row["text"]) for row in actual
    )
    assert all(row[name] == name for row in actual for name in CONFLICTING_COLUMN_NAMES)
    assert rows_of(codec.encode(make_documents_df(spark, []))) == []


def test_texts_are_encoded_once_and_chunks_are_shuffled_once(spark, capsys):
    codec = PieceCodec(spark, get_tokenizer_path(SENTENCEPIECE_FILE), 50)
    encoded = codec.encode(
        make_documents_df(spark, [(1, "short"), (2, random_text(1, 40))])
    )
    result = encoded.select("ids", codec.decode("ids").alias("decoded"))
    result.collect()
    result.explain()
    plan = capsys.readouterr().out.split("Initial Plan")[0]
    assert plan.count("encode(") == plan.count("MapInArrow _cut") == 1


def test_decode_handles_control_unknown_null_and_partial_utf8_ids(spark, model):
    text_ids = model.encode("a b")
    lead_byte_id = model.piece_to_id("<0xC3>")
    id_lists = [[1, *text_ids, 2], [0, *text_ids], [lead_byte_id, *text_ids], [], [2]]
    df = small_frame(
        spark,
        [(ids,) for ids in [*id_lists, None, [None, *text_ids]]],
        "ids array<int>",
    )
    decoded = df.select(
        PieceCodec(spark, get_tokenizer_path(SENTENCEPIECE_FILE)).decode("ids")
    )
    assert [row[0] for row in decoded.collect()] == [
        *map(model.decode, id_lists),
        None,
        "a b",
    ]


@pytest.mark.parametrize("count", range(1, 8))
def test_max_plus_scan_matches_exhaustive_search(count):
    rng = np.random.default_rng(count)
    sizes = [1, *[3] * (count - 1), 1]
    matrices = [rng.normal(size=shape) for shape in itertools.pairwise(sizes)]

    def path_weight(path):
        return sum(
            matrix[step] for matrix, step in zip(matrices, itertools.pairwise(path))
        )

    assert tuple(best_path_states(matrices)) == max(
        itertools.product(*map(range, sizes)), key=path_weight
    )
