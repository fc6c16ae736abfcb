"""Test that joins are salted and stay correct when duplicate groups each hold a third of a corpus."""

import pytest

from tests.llm.support import collect_by_id, make_documents_df, random_text
from tests.llm.test_line_dedup import brute_force_kept_lines
from understory import limits
from understory.llm import mixed_buckets, suffix_array
from understory.llm.line_dedup import remove_repeated_lines
from understory.llm.near_dedup import near_duplicate_classes
from understory.operators import skew


@pytest.fixture
def salted(monkeypatch):
    """Record the join columns in which hot keys are detected, using a 30-row threshold."""
    salted_columns = set()
    original_hot_keys = skew.hot_keys

    def hot_keys_spy(df, on):
        hot = original_hot_keys(df, on)
        salted_columns.update(on if hot else ())
        return hot

    monkeypatch.setattr(limits, "HOT_KEY_ROWS", 30)
    monkeypatch.setattr(skew, "hot_keys", hot_keys_spy)
    return salted_columns


def test_salts_joins_for_exact_and_near_duplicates(spark, salted):
    texts = [random_text(0, 80)] * 50 + [f"{random_text(1, 80)} {i}" for i in range(50)]
    texts += [random_text(seed, 80) for seed in range(2, 52)]
    result = collect_by_id(
        near_duplicate_classes(make_documents_df(spark, list(enumerate(texts))))
    )
    classes = [
        (result[key]["class_id"], result[key]["class_size"]) for key in range(150)
    ]
    assert classes == [(0, 50)] * 50 + [(50, 50)] * 50 + [
        (key, 1) for key in range(100, 150)
    ]
    assert salted >= {"content", "label", "bucket", "b"}


def test_salts_buckets_above_broadcast_threshold_without_resampling(spark, monkeypatch):
    sampled_columns = []
    bucket_joins = []
    original_hot_keys = skew.hot_keys
    original_join = skew.salted_join

    def hot_keys_spy(df, on):
        sampled_columns.extend(on)
        return original_hot_keys(df, on)

    def salted_join_spy(facts, lookup, on, how="inner", hot=None):
        if on == ["bucket"]:
            large_df = facts.groupBy("bucket").count().where("count >= 30")
            bucket_joins.append(
                (
                    set(hot or ()),
                    set(collect_by_id(large_df.selectExpr("xxhash64(bucket) h"), "h")),
                )
            )
        return original_join(facts, lookup, on, how, hot)

    monkeypatch.setattr(limits, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(limits, "HOT_KEY_ROWS", 30)
    monkeypatch.setattr(mixed_buckets, "CROWDED_TEXTS", 10)
    monkeypatch.setattr(skew, "hot_keys", hot_keys_spy)
    monkeypatch.setattr(skew, "salted_join", salted_join_spy)
    # The near duplicates produce single-class buckets; the shared template produces mixed ones.
    texts = [f"{random_text(0, 80)} {i}" for i in range(50)]
    texts += [
        f"{random_text(1, 60)} {random_text(seed // 2, 25)} {seed}"
        for seed in range(50, 110)
    ]
    result = collect_by_id(
        near_duplicate_classes(make_documents_df(spark, list(enumerate(texts))))
    )
    expected = [0] * 50 + [key // 2 * 2 for key in range(50, 110)]
    assert [result[key]["class_id"] for key in range(110)] == expected
    assert sampled_columns.count("bucket") == 1
    assert len(bucket_joins) == 3 and all(
        large and hot == large for hot, large in bucket_joins
    )


def test_salts_joins_for_frequent_line_run(spark, salted):
    footer = "\n".join(random_text(seed, 6) for seed in (-1, -2, -3))
    rows = [
        (key, f"{random_text(key, 9)}\n{'' if key % 3 else footer}")
        for key in range(150)
    ]
    result = collect_by_id(remove_repeated_lines(make_documents_df(spark, rows)))
    assert {
        key: row["kept_text"] for key, row in result.items()
    } == brute_force_kept_lines(rows, 2)
    assert salted >= {"rank", "next", "interval"}


def test_frequent_run_does_not_force_join_of_all_suffixes(spark, monkeypatch):
    join_row_counts = []
    original_join = suffix_array.salted_join

    def salted_join_spy(suffixes, *args):
        join_row_counts.append(suffixes.count())
        return original_join(suffixes, *args)

    monkeypatch.setattr(suffix_array, "salted_join", salted_join_spy)
    # 40 sequences are identical, and the other 160 form duplicate pairs.
    symbol_expr = "if(id < 160, 0, id DIV 8 * 4) + id % 4 AS symbol"
    symbols_df = spark.range(800).selectExpr(
        "id DIV 4 AS sequence", "id AS position", symbol_expr
    )
    result = collect_by_id(suffix_array.build_suffix_array(symbols_df), "rank")
    assert sorted(result) == list(range(800))
    assert sum(row["lcp"] for row in result.values()) == (39 + 80) * (4 + 3 + 2 + 1)
    assert max(join_row_counts[1:]) == 160
