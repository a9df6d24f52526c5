import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm.words import CHUNK_BYTES, TokenizedTexts, chunks, shingles
from tests.llm.corpus import shingle_set

TEXTS = st.lists(st.text("aB1éÉ _.\n “。", max_size=60), min_size=1, max_size=5)


@settings(deadline=None)
@given(TEXTS)
def test_tokenizes_into_lowercase_alphanumeric_words(texts):
    tokenized = TokenizedTexts.of(pa.array(["sliced off", *texts])[1:])
    words = [
        tokenized.data[start:end].tobytes().decode()
        for start, end in zip(tokenized.starts, tokenized.ends)
    ]
    expected = [re.findall(r"[^\W_]+", text.lower()) for text in texts]
    assert [
        words[start:end] for start, end in zip(tokenized.bounds, tokenized.bounds[1:])
    ] == expected
    assert (
        len(set(zip(words, tokenized.hashes())))
        == len(set(words))
        == len(set(tokenized.hashes()))
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    row_indices, hashes = shingles(pa.array(texts), width)
    hash_sets = [set(hashes[row_indices == row]) for row in range(len(texts))]
    shingle_sets = [shingle_set(text, width) for text in texts]
    assert [len(a & b) for a in hash_sets for b in hash_sets] == [
        len(a & b) for a in shingle_sets for b in shingle_sets
    ]


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * i + "b" + "a" * (99 - i) for i in range(100)]
    assert (
        len(
            np.unique(TokenizedTexts.of(pa.array(variants, pa.large_string())).hashes())
        )
        == 100
    )


def test_chunks_cover_all_texts_without_splitting_any():
    texts = pa.array(["a", "b" * (CHUNK_BYTES + 1), "", "c"])
    assert list(chunks(texts)) == [slice(0, 1), slice(1, 2), slice(2, 4)]
