from __future__ import annotations

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.tables import collect_at_most
from orderloom.llm.words import (
    LETTERS_AND_DIGITS,
    VERBATIM,
    Vocabulary,
    hash_windows,
    hash_words,
    apply_text_udf,
    mix64,
)
from tests.llm.corpus import documents

TEXTS = st.lists(
    st.text("aAb1 \n\x0b\x1c\x00.-é\xa0", max_size=40).map(str.encode), max_size=8
)


@settings(database=None, deadline=None)
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    tokenizers = {
        VERBATIM: bytes.split,
        LETTERS_AND_DIGITS: lambda text: re.findall(
            rb"[0-9a-z\x80-\xff]+", text.lower()
        ),
    }
    for normalization, tokenize in tokenizers.items():
        pairs = set()
        for text, hashes in zip(texts, hash_words(texts, normalization), strict=True):
            pairs.update(zip(tokenize(text), hashes.tolist(), strict=True))
        assert (
            len(pairs)
            == len({word for word, _ in pairs})
            == len({word_hash for _, word_hash in pairs})
        )


def test_hashes_depend_on_chunk_order_and_word_order():
    long_word_hashes, short_word_hashes = hash_words(
        [b"aaaaaaaabbbbbbbb bbbbbbbbaaaaaaaa", b"a b a b"], VERBATIM
    )
    first, second, third = hash_windows(short_word_hashes, 2)
    assert long_word_hashes[0] != long_word_hashes[1]
    assert first == third != second
    assert len(hash_windows(short_word_hashes, 5)) == 0


def test_vocabulary_finds_only_known_hashes():
    hashes = mix64(np.arange(5000, dtype=np.uint64))
    vocabulary = Vocabulary(hashes[::7])
    positions, vocab_indices = vocabulary.find(hashes)
    assert positions.tolist() == list(range(0, 5000, 7))
    assert (vocabulary.hashes[vocab_indices] == hashes[positions]).all()
    assert len(Vocabulary(hashes[:0]).find(hashes)[0]) == 0


def test_text_udf_receives_complete_texts_in_order_in_bounded_batches(spark):
    texts = [None, "é" * 400_000, *("ab" * 5000 for _ in range(200))]
    sizes_col = apply_text_udf(
        lambda batch: [[len(text), len(batch)] for text in batch], "array<int>", "text"
    )
    results = [
        row[0]
        for row in documents(spark, texts).coalesce(1).select(sizes_col).collect()
    ]
    assert [text_size for text_size, _ in results] == [0, 800_000, *[10_000] * 200]
    assert max(batch_size for _, batch_size in results) < 30


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 3 rows"):
        collect_at_most(spark.range(4), 3, "rows")
