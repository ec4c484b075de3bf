from __future__ import annotations

import hashlib
import random
import re
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from growthwatch.errors import InvalidParameterError
from growthwatch.llm import periodic_runs, queries
from growthwatch.llm.periodic_runs import (
    RunThresholds,
    collapse_periodic_runs,
    find_periodic_runs,
    find_runs_in_texts,
)
from tests.comparison import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_prose

# Nested repeating patterns, truncated at arbitrary offsets.
PERIODIC_TEXT = st.recursive(
    st.text("abc", min_size=1, max_size=4),
    lambda inner: st.builds(
        lambda parts, repeats, offset: ("".join(parts) * repeats)[offset:400],
        st.lists(inner, min_size=1, max_size=3),
        st.integers(1, 9),
        st.integers(0, 3),
    ),
    max_leaves=8,
)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_word_runs(*texts, rule=RunThresholds()):
    return find_runs_in_texts(
        pa.array([" ".join(words).encode() for words in texts], pa.binary()), rule
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(PERIODIC_TEXT, max_size=3),
    st.integers(0, 20),
    st.integers(2, 5),
    st.sampled_from([1, 4, 32]),
    st.booleans(),
)
def test_runs_match_brute_force(
    texts, min_words, min_repeats, phrase_words, force_skipping
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(periodic_runs, "PHRASE_WORDS", phrase_words)
        patch.setattr(periodic_runs, "FEW_OCCURRENCES", 0 if force_skipping else 1000)
        actual = find_word_runs(*texts, rule=RunThresholds(min_words, min_repeats))
    assert actual == [
        brute_force.periodic_runs(text, min_words, min_repeats) for text in texts
    ]


def test_run_must_meet_both_word_and_repeat_thresholds():
    texts = [
        "a" * 5,
        "a" * 6,
        "ab" * 3 + "a",
        "ab" * 4,
        "x" + "abc" * 4 + "abx",
        "aA" * 3,
    ]
    assert find_word_runs(*texts) == [
        [],
        [(0, 6, 1)],
        [],
        [(0, 8, 2)],
        [(1, 14, 3)],
        [],
    ]


def test_finds_nested_runs_without_crossing_text_boundaries():
    nested_runs = [(0, 6, 1), (0, 28, 7), (7, 6, 1), (14, 6, 1), (21, 6, 1)]
    assert find_word_runs("aaaaaab" * 4, "aaa", "aaa") == [nested_runs, [], []]


def test_long_runs_and_small_vocabularies_do_not_take_quadratic_time():
    digits = random.Random(1).choices("01", k=200_000)
    line = words_of(generate_prose(997, 1))
    start_time = time.process_time()
    word_runs, phrase_runs, line_runs, digit_runs = find_word_runs(
        "a" * 200_000, "aab" * 70_000, line * 200, digits
    )
    assert time.process_time() - start_time < 30
    assert (word_runs, phrase_runs, line_runs) == (
        [(0, 200_000, 1)],
        [(0, 210_000, 3)],
        [(0, 199_400, 997)],
    )
    expected_prefix_runs = brute_force.periodic_runs(digits[:2100])
    assert (
        [run for run in digit_runs if run[0] < 2000]
        == [run for run in expected_prefix_runs if run[0] < 2000]
        != []
    )


def test_finds_runs_in_edge_case_long_and_duplicate_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_prose(3000, 1)} {'über alles, ' * 500}",
        "😀 " * 7,
        "😀 " * 7,
    ]
    doc_ids = [*range(len(texts) - 2), 99, 99]
    actual = find_periodic_runs(make_documents_df(spark, texts, doc_ids)).collect()
    expected = []
    for doc_id, words in zip(doc_ids, map(words_of, texts)):
        runs = brute_force.periodic_runs(words)
        expected.append((doc_id, runs, brute_force.remove_periodic_runs(words, runs)))
    assert (
        sorted(
            (row.doc_id, list(map(tuple, row.runs)), words_of(row.collapsed))
            for row in actual
        )
        == expected
    )
    assert None not in [row.collapsed for row in actual]


def test_collapse_preserves_whitespace_and_schema(spark):
    documents_df = make_documents_df(
        spark,
        [" go\ton  go on\ngo on go on go\n\nend ", "no  loop", None, "x x x x x x"],
    )
    collapsed_df = collapse_periodic_runs(documents_df)
    assert collapsed_df.dtypes == documents_df.dtypes
    assert collect_sorted_rows(collapsed_df, "doc_id", "text", "n_chars", "start") == [
        (0, " go\ton\n\nend ", 12, "start"),
        (1, "no  loop", 8, "start"),
        (2, None, None, "start"),
        (3, "x", 1, "start"),
    ]


def test_summary_compares_repeat_counts_exactly_and_breaks_ties_by_position(
    spark, tmp_path
):
    def make_periodic_words(prefix, period, length):
        return [f"{prefix}{i % period}" for i in range(length)]

    # The first two runs both repeat 4.000 times when truncated to three decimals.
    texts = [
        make_periodic_words("a", 1002, 4009) + make_periodic_words("b", 1001, 4005),
        make_periodic_words("a", 3, 12) + make_periodic_words("b", 2, 8),
        [],
    ]
    make_documents_df(spark, ["\n ".join(words) for words in texts]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    near_tie_row, tie_row, empty_row = collect_sorted_rows(
        queries.looping_texts(spark, str(tmp_path))
    )
    digests = [
        hashlib.sha256(text).hexdigest()
        for text in (b"0,12,3\n12,8,2\n", b"a0 a1 a2 b0 b1", b"", b"")
    ]
    assert near_tie_row[:6] == (0, 2, 4009, 4005, 1001, 4000)
    assert (tie_row, empty_row) == (
        (1, 2, 0, 12, 3, 4000, *digests[:2]),
        (2, 0, None, None, None, None, *digests[2:]),
    )


def test_handles_empty_input_and_rejects_invalid_thresholds(spark):
    assert find_periodic_runs(make_documents_df(spark, [])).collect() == []
    with pytest.raises(InvalidParameterError):
        RunThresholds(min_repeats=1)
