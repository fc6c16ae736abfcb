"""Test the built-in jobs and the pipeline on the sample tables plus synthetic edge-case rows."""

import hashlib
import os
import re
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    random_text,
    rows_of,
    with_conflicting_columns,
)
from tests.llm.test_line_dedup import brute_force_kept_lines
from tests.llm.test_substring_dedup import brute_force_removed_bytes
from tests.support import assert_same_rows, read_latest_output
from understory.llm import jobs, jobs_sql
from understory.llm.__main__ import main
from understory.llm.tables import SCHEMAS, read_corpus, get_tokenizer_path

LARGE_PAGE = f"<p>{random_text(1, 300)}</p>"
EDGE_CASE_ROWS = {
    "documents": [(-1, None), (-2, ""), (2**40, "\n\n")],
    "labels": [(-1, None), (-7, 1)],
    "embeddings": [(-20, None), (-40, [0.0] * 64), (-1, [float("nan")] * 64)],
    "pages": [
        (-1, None, None),
        (-2, None, ""),
        (-3, None, LARGE_PAGE),
        (-4, "x", LARGE_PAGE),
    ],
    "conversations": [(-1, None, None, None)],
}


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name in SCHEMAS:
        table = pq.read_table(
            Path(os.environ["TEST_DATA_DIR"], "sf0.001", f"{name}.parquet")
        )
        rows = [dict(zip(table.column_names, row)) for row in EDGE_CASE_ROWS[name]]
        edge_cases = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def column_by_id(corpus, table_name, column):
    table = pq.read_table(f"{corpus}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


@pytest.fixture(scope="module")
def texts(corpus):
    return column_by_id(corpus, "documents", "text")


def test_cli_writes_equal_fingerprints_for_equal_texts(spark, corpus, texts, tmp_path):
    main(["fingerprint_documents", corpus, str(tmp_path)])
    rows = read_latest_output(tmp_path / "result").to_pylist()
    pairs = {(texts[row["doc_id"]] or "", row["fingerprint"]) for row in rows}
    assert len(rows) == len(texts) and {len(set(values)) for values in zip(*pairs)} == {
        len(pairs)
    }


def test_embedding_search_has_high_recall(spark, corpus):
    vectors = column_by_id(corpus, "embeddings", "embedding")
    matrix = np.array([vectors[vec_id] for vec_id in range(len(vectors) - 3)])
    scores = matrix @ matrix.T - 9 * np.eye(len(matrix))
    result = rows_of(jobs.search_embeddings(spark, corpus))
    hits = [
        row["vec_id"] in np.argsort(-scores[row["query_id"]])[:20] for row in result
    ]
    assert Counter(row["query_id"] for row in result) == dict.fromkeys(
        range(0, len(matrix), 20), 20
    )
    assert np.mean(hits) >= 0.9


def test_substring_dedup_hashes_remaining_bytes(spark, corpus, texts):
    removed_by_id = brute_force_removed_bytes(texts.items(), 400)
    result = collect_by_id(jobs.dedup_substrings(spark, corpus))
    for doc_id, text in texts.items():
        removed, row = removed_by_id[doc_id], result[doc_id]
        kept_bytes = bytes(
            byte for i, byte in enumerate((text or "").encode()) if i not in removed
        )
        assert row["kept_sha256"] == hashlib.sha256(kept_bytes).hexdigest()
        assert row["n_removed"] == len(removed)
        assert row["n_spans"] == sum(offset - 1 not in removed for offset in removed)


def test_near_duplicates_cover_all_similar_shingle_sets(spark, corpus, texts):
    result = collect_by_id(jobs.group_near_duplicates(spark, corpus))
    words_by_id = {
        doc_id: (text or "").lower().split() for doc_id, text in texts.items()
    }
    shingle_sets = {
        key: set(zip(*(words[i:] for i in range(5))))
        for key, words in words_by_id.items()
        if words[4:]
    }
    for doc_id, shingles in shingle_sets.items():
        jaccard = {
            key: len(shingles & other) / len(shingles | other)
            for key, other in shingle_sets.items()
        }
        similar_ids = [key for key in shingle_sets if jaccard[key] >= 0.8]
        assert {result[key]["class_id"] for key in similar_ids} == {
            result[doc_id]["class_id"]
        }
        assert result[doc_id]["class_size"] == 1 or sorted(jaccard.values())[-2] > 0.3


def test_quality_scores_are_accurate_on_held_out_documents(spark, corpus, texts):
    result = collect_by_id(jobs.score_quality(spark, corpus))
    labels = column_by_id(corpus, "labels", "quality")
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 3 == 1}
    assert {doc_id for doc_id, row in result.items() if row["held_out"]} == held_out
    is_correct = [
        result[key]["predicted"] == labels[key] for key in held_out & labels.keys()
    ]
    assert np.mean(is_correct) > 0.93


def test_archive_pages_matches_reference_sql(spark, corpus):
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW pages AS FROM '{corpus}/pages.parquet'")
        expected = (
            connection.sql(jobs_sql.ARCHIVE_PAGES_SQL).to_arrow_table().to_pylist()
        )
    assert_same_rows(rows_of(jobs.archive_pages(spark, corpus)), expected)


def test_packed_pieces_cover_documents_and_fill_sequences(spark, corpus, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(jobs.BYTE_BPE_FILE))
    encoded = {key: tokenizer.encode(text or "").ids for key, text in texts.items()}
    tokens_by_id = {
        key: np.array([*tokens, 0], "<u4") for key, tokens in encoded.items()
    }
    doc_offsets, seq_lengths = Counter(), Counter()
    for row in rows_of(jobs.pack_documents(spark, corpus).orderBy("start")):
        tokens = tokens_by_id[row["doc_id"]]
        assert (row["start"], row["doc_tokens"]) == (
            doc_offsets[row["doc_id"]],
            len(tokens),
        )
        assert row["ids_crc32"] == zlib.crc32(tokens[row["start"] :][: row["length"]])
        doc_offsets[row["doc_id"]] += row["length"]
        seq_lengths[row["sequence_id"]] += row["length"]
    assert doc_offsets == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_id.items()
    }
    assert max(
        seq_lengths.values()
    ) == 1_024 and seq_lengths.total() > 0.99 * 1_024 * len(seq_lengths)


def test_sentencepiece_encoding_round_trips(spark, corpus, texts):
    model = SentencePieceProcessor(
        model_file=get_tokenizer_path(jobs.SENTENCEPIECE_FILE)
    )
    result = collect_by_id(jobs.encode_sentence_pieces(spark, corpus))
    assert all(
        result[key]["ids"] == model.encode(text or "") for key, text in texts.items()
    )
    assert all(row["round_trip"] for row in result.values())


def test_line_dedup_and_chat_formatting_use_no_python_udfs(
    spark, corpus, texts, capsys
):
    deduped_df = jobs.dedup_line_runs(spark, corpus)
    chats_df = jobs.format_conversations(spark, corpus)
    deduped_texts = {
        doc_id: row["text"] for doc_id, row in collect_by_id(deduped_df).items()
    }
    assert deduped_texts == brute_force_kept_lines(texts.items(), 1)
    roles = pq.read_table(f"{corpus}/conversations.parquet")["role"].to_pylist()
    num_loss_spans = sum(len(row["loss_spans"]) for row in rows_of(chats_df))
    assert num_loss_spans == len(roles) - roles.count("system")
    for df in (deduped_df, chats_df):
        df.explain()
    assert not re.search("EvalPython|InArrow|InPandas", capsys.readouterr().out)


def test_line_dedup_stage_removes_single_repeated_line(spark, corpus):
    docs = make_documents_df(
        spark, [(1, "a\nfooter\nb"), (2, "c\nfooter\nd"), (3, "footer")]
    )
    result = collect_by_id(corpus_pipeline.dedup_lines(spark, docs, corpus))
    assert {key: row["text"] for key, row in result.items()} == {
        1: "a\nfooter\nb",
        2: "c\nd",
    }


def test_pipeline_applies_every_stage(spark, corpus, texts, tmp_path):
    sequences = rows_of(corpus_pipeline.run(spark, corpus, str(tmp_path)))
    tables = [
        read_latest_output(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    filtered, line_deduped, near_deduped, final = (
        dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
        for table in tables
    )
    columns = read_corpus(spark, corpus, "documents").columns
    assert all(table.column_names == columns for table in tables)
    assert all(
        row["n_chars"] == len(row["text"] or "") for row in tables[-1].to_pylist()
    )

    labels = column_by_id(corpus, "labels", "quality")
    assert all(
        (doc_id in filtered) == label for doc_id, label in labels.items() if doc_id >= 0
    )
    expected = brute_force_kept_lines(
        filtered.items(), corpus_pipeline.MIN_REPEATED_LINES
    )
    assert line_deduped == {
        key: text
        for key, text in expected.items()
        if text == filtered[key] or text.strip()
    }
    assert near_deduped.items() <= line_deduped.items() and len(
        set(near_deduped.values())
    ) == len(near_deduped)
    removed = brute_force_removed_bytes(
        near_deduped.items(), corpus_pipeline.MIN_REPEATED_BYTES, keep_first=True
    )
    assert (
        {key for key in near_deduped if final.get(key, 0) != near_deduped[key]}
        == removed.keys()
        != set()
    )
    assert {
        piece["doc_id"] for row in sequences for piece in row["pieces"]
    } == final.keys()


@pytest.mark.parametrize("rows", [0, 30])
def test_stages_handle_empty_tables_duplicate_rows_and_extra_columns(
    spark, corpus, rows
):
    sample_df = read_corpus(spark, corpus, "documents").orderBy("doc_id").limit(rows)
    input_df = docs = with_conflicting_columns(sample_df.union(sample_df))
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_df.columns
        docs = stage(spark, docs, corpus).checkpoint()
    starts = [
        (piece["doc_id"], piece["start"])
        for row in rows_of(docs)
        for piece in row["pieces"]
    ]
    assert len(starts) == len(set(starts)) >= rows / 2
