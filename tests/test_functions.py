"""Tests for growth rates, alert thresholds and text formatting, using hand-computed cases and exact fractions."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from growthwatch.functions.growth import growth, meets_growth_threshold
from growthwatch.functions.text import escape_html, format_growth_percent
from growthwatch.settings import DEFAULT_THRESHOLD

# Each case is (baseline, current total, formatted growth, alert flag).
CASES = [
    ("5", "6", "20.00%", True),
    ("100", "119", "19.00%", False),
    ("1.00", "1.20", "20.00%", True),
    ("100000.00", "119999.99", "20.00%", False),
    ("10", "5", "-50.00%", False),
    ("0", "7", "100.00%", True),
    ("0", "0", "100.00%", True),
    ("0", "-7", "100.00%", True),
    ("-100", "-150", "50.00%", True),
    ("-100", "50", "-150.00%", False),
    ("-100", "-100", "0.00%", False),
    ("100000.00", "99999.99", "-0.00%", False),
    ("32", "41", "28.12%", True),
    ("32", "43", "34.38%", True),
    ("1", "50", "4900.00%", True),
    ("0.01", "9999999999999999.99", "99999999999999999800.00%", True),
    (None, "9", None, False),
    ("0", None, None, False),
]
MAX_CENTS = 10**18 - 1


def evaluate_growth(spark, pairs, threshold=DEFAULT_THRESHOLD):
    columns = {
        name: pa.array(
            [None if value is None else Decimal(value) for value in values],
            pa.decimal128(18, 2),
        )
        for name, values in zip(("base", "current"), zip(*pairs))
    }
    baseline = F.col("base")
    current = F.col("current")
    result_cols = [
        format_growth_percent(current, baseline),
        meets_growth_threshold(current, baseline, threshold),
        growth(current, baseline),
    ]
    return spark.createDataFrame(pa.table(columns)).select(*result_cols).collect()


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_growth_matches_hand_computed_cases(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    assert [
        row[:2] for row in evaluate_growth(spark, [case[:2] for case in CASES])
    ] == [case[2:] for case in CASES]


def test_zero_baseline_counts_as_exactly_100_percent_growth(spark):
    assert [
        evaluate_growth(spark, [("0", "50")], Decimal(threshold))[0][1]
        for threshold in ("1", "1.0001")
    ] == [True, False]


@st.composite
def cent_pairs(draw):
    """Generate a baseline and a total that is either arbitrary or within a cent of the threshold or a rounding tie."""
    baseline = draw(st.integers(-MAX_CENTS // 2, MAX_CENTS // 2).filter(bool))
    near_boundary = baseline * draw(
        st.sampled_from([24_000, 24_001, 24_003])
    ) // 20_000 + draw(st.integers(-1, 1))
    return baseline, draw(st.just(near_boundary) | st.integers(-MAX_CENTS, MAX_CENTS))


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(cent_pairs(), min_size=30, max_size=60))
def test_growth_matches_exact_arithmetic(spark, pairs):
    results = evaluate_growth(
        spark, [[Decimal(cents) / 100 for cents in pair] for pair in pairs]
    )
    for (baseline, current), (text, is_alert, ratio) in zip(pairs, results):
        exact = Fraction(current - baseline, baseline)
        whole, hundredths = divmod(round(abs(exact) * 10_000), 100)
        assert text == f"{'-' if exact < 0 else ''}{whole}.{hundredths:02d}%"
        assert is_alert == (exact >= Fraction(1, 5))
        assert ratio == pytest.approx(float(exact))


def test_only_markup_characters_are_escaped(spark):
    escaped_cols = [
        escape_html(F.lit(text)) for text in ("A & <B> \"c\" 'd' &amp;", None)
    ]
    assert tuple(spark.range(1).select(*escaped_cols).first()) == (
        "A &amp; &lt;B&gt; \"c\" 'd' &amp;amp;",
        "",
    )
