from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from growthwatch.errors import MissingInputError
from growthwatch.llm import tokenizing
from tests.llm.brute_force import encode_with_reference_tokenizer
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_prose

EDGE_CASE_TEXT = st.text(
    "aZs1.,'! \n\t\r\x1c\x85\xa0\u1680\u2003\u2028\u3000\u0301éΣİ¨€あ😀", max_size=30
)


def encode_texts(encoder, texts):
    token_ids = encoder.encode(
        pa.array([(text or "").encode() for text in texts], pa.binary()), 1
    )
    return [np.frombuffer(row, "<u4").tolist() for row in token_ids.to_pylist()]


@pytest.mark.parametrize("name", ["byte_tokenizer", "word_tokenizer"])
def test_per_word_encoding_matches_reference_tokenizer(request, name):
    tokenizer = request.getfixturevalue(name)
    encoder = tokenizing.CachingEncoder(tokenizer)
    assert encoder._goes_by_word

    @settings(deadline=None, max_examples=15)
    @given(
        st.lists(
            st.one_of(EDGE_CASE_TEXT, st.text(max_size=20)), min_size=40, max_size=60
        )
    )
    def assert_matches_reference(texts):
        assert encode_texts(
            encoder, texts + EDGE_CASE_TEXTS
        ) == encode_with_reference_tokenizer(tokenizer, texts + EDGE_CASE_TEXTS)

    assert_matches_reference()


def test_cache_eviction_does_not_change_token_ids(byte_tokenizer):
    encoder = tokenizing.CachingEncoder(byte_tokenizer, memory=20_000)
    texts = [generate_prose(500, seed) for seed in range(8)]
    assert [
        encode_texts(encoder, [text])[0] for text in texts
    ] == encode_with_reference_tokenizer(byte_tokenizer, texts)


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(byte_tokenizer):
    tokenizer_config = json.loads(byte_tokenizer)
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer = json.dumps(tokenizer_config).encode()
    assert encode_texts(
        tokenizing.CachingEncoder(tokenizer), EDGE_CASE_TEXTS
    ) == encode_with_reference_tokenizer(tokenizer, EDGE_CASE_TEXTS)


def test_missing_vocabulary_error_includes_file_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="absent.json"):
        tokenizing.read_vocabulary(spark, "absent.json", str(tmp_path))
