from __future__ import annotations

import os
from pathlib import Path

import pytest
import tokenizers

from orderloom.llm.tables import read_table
from orderloom.llm.token_counts import (
    Tokenizer,
    TokenTotals,
    count_tokens,
    to_delete_changes,
    to_insert_changes,
    to_update_changes,
)
from orderloom.session import create_small_df
from orderloom.sources.store import Store
from tests.comparison import assert_rows_equal
from tests.llm.corpus import documents, make_edge_case_rows


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def count_elsewhere():
    """Return a reference token counter that uses Hugging Face tokenizers with the same vocabulary."""
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    reference_tokenizer.encode_special_tokens = True
    return lambda text: len(
        reference_tokenizer.encode(text or "", add_special_tokens=False)
    )


@pytest.fixture
def totals(spark, tmp_path):
    return TokenTotals(spark, str(tmp_path / "totals"))


@pytest.fixture
def counts(spark):
    schema = (
        "source string, lang string, tokenizer string, n_tokens bigint, n_bytes bigint"
    )
    return lambda *rows: create_small_df(spark, rows, schema)


def test_counts_match_reference_tokenizer(spark, sample, tokenizer, count_elsewhere):
    documents_df = read_table(spark, sample, "documents").union(
        documents(spark, ["a <|endoftext|> b"])
    )
    expected = [
        (row.doc_id, count_elsewhere(row.text), len(row.text.encode()))
        for row in documents_df.collect()
    ]
    assert_rows_equal(
        count_tokens(documents_df, [tokenizer]).select("doc_id", "n_tokens", "n_bytes"),
        expected,
    )


def test_counts_all_edge_case_rows_for_each_tokenizer(
    odd_documents, tokenizer, count_elsewhere, totals
):
    second_tokenizer = Tokenizer.from_file("byte_bpe_multi_50k.tiktoken")
    totals.commit(
        to_insert_changes(count_tokens(odd_documents, [tokenizer, second_tokenizer])), 1
    )
    grand_totals = {
        row.tokenizer: row
        for row in totals.with_subtotals().filter("all_sources AND all_langs").collect()
    }
    assert (
        grand_totals[tokenizer.version].n_documents
        == grand_totals[second_tokenizer.version].n_documents
        == len(make_edge_case_rows())
    )
    assert grand_totals[tokenizer.version].n_tokens == sum(
        count_elsewhere(row[1]) for row in make_edge_case_rows()
    )


def test_counts_tokens_in_long_whitespace_run(tokenizer):
    assert tokenizer.count(" " * 1_500_000 + "a") == 1_500_000


def test_inserts_updates_and_deletes_match_full_recount(totals, counts):
    web_row = ("web", "en", "v1", 10, 40)
    old_row = ("web", "en", "v1", 5, 20)
    book_row = ("books", None, "v1", 7, 30)
    updated_row = (None, "de", "v1", 6, 21)
    retokenized_row = ("web", "en", "v2", 8, 40)
    totals.commit(
        to_insert_changes(counts(web_row, web_row, old_row, book_row)), "first"
    )
    assert_rows_equal(
        totals.read(),
        [("web", "en", "v1", 3, 25, 100), ("books", None, "v1", 1, 7, 30)],
    )
    totals.commit(
        to_update_changes(counts(old_row), counts(updated_row)).union(
            to_insert_changes(counts(retokenized_row))
        ),
        "second",
    )
    totals.commit(to_delete_changes(counts(web_row, book_row)), "third")
    assert_rows_equal(
        totals.read(),
        [(*row[:3], 1, *row[3:]) for row in (web_row, updated_row, retokenized_row)],
    )


def test_batch_is_applied_exactly_once_across_retries_and_failures(
    spark, tmp_path, totals, counts, monkeypatch
):
    batch_df = to_insert_changes(counts(("web", "en", "v1", 10, 40)))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Store, "commit", lambda *_: 1 / 0)
        totals.commit(batch_df, 0)
    assert totals.read().collect() == []
    restarted_totals = TokenTotals(spark, str(tmp_path / "totals"))
    assert [
        totals.commit(batch_df, 0),
        totals.commit(batch_df, 1),
        restarted_totals.commit(batch_df, 0),
    ] == [True, True, False]
    assert_rows_equal(restarted_totals.read(), [("web", "en", "v1", 2, 20, 80)])


def test_numeric_batch_ids_are_deduplicated_in_any_order_and_stored_as_one_range(
    spark, tmp_path, totals, counts
):
    batch_df = to_insert_changes(counts(("web", "en", "v1", 10, 40)))
    applied = [
        totals.commit(batch_df, batch_id)
        for batch_id in (2, 0, "2", 1, 0, 1, "02", "02", 3)
    ]
    assert applied == [True, True, False, True, False, False, True, False, True]
    assert_rows_equal(totals.read(), [("web", "en", "v1", 5, 50, 200)])
    assert Store(spark, str(tmp_path / "totals")).current().state == {
        "batches": ["02"],
        "batch_runs": [[0, 3]],
    }


def test_rejects_delete_without_matching_insert(totals, counts):
    totals.commit(to_insert_changes(counts(("web", "en", "v1", 10, 40))), 0)
    with pytest.raises(ValueError, match="never added"):
        totals.commit(to_delete_changes(counts(("web", "en", "v1", 9, 40))), 1)
    assert_rows_equal(totals.read(), [("web", "en", "v1", 1, 10, 40)])


def test_empty_batch_leaves_totals_unchanged(totals, no_documents, tokenizer):
    assert totals.commit(to_insert_changes(count_tokens(no_documents, [tokenizer])), 0)
    assert totals.read().collect() == []
