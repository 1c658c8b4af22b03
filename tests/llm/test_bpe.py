"""Tests for BPE encoding, decoding and token statistics, with `tokenizers` as the reference."""

import hashlib
import math
import os
import random
import string
import struct
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelscope.llm import bpe
from parcelscope.llm.queries import token_length_histogram, token_round_trip
from parcelscope.llm.token_counts import (
    compute_length_histogram,
    compute_length_quantiles,
    compute_token_totals,
    compute_truncation_losses,
)
from tests.llm.support import create_documents_df, generate_text
from tests.support import frame, get_physical_plan, rows

TEXT_FRAGMENTS = [
    *"'stlraS1!é中😀  \n\t\xa0\x1c\0",
    "re",
    "ll",
    "́",
    "<|endoftext|>",
    "<|",
]


def assert_encoding_matches_reference(tokenizer, library_tokenizer, texts):
    actual = tokenizer.encode(pa.array(texts, pa.string())).to_lists()
    expected = library_tokenizer.encode_batch(texts, add_special_tokens=False)
    assert actual.to_pylist() == [encoding.ids for encoding in expected]
    assert tokenizer.decode(actual).to_pylist() == texts


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=10).map("".join), min_size=1
    )
)
def test_encode_matches_reference_for_edge_case_texts(
    tokenizer, library_tokenizer, texts
):
    assert_encoding_matches_reference(tokenizer, library_tokenizer, texts)


def test_encode_matches_reference_for_unicode_and_long_words(
    tokenizer, library_tokenizer
):
    code_points = [*range(0x3100), *range(0xA000, 0xAC00), *range(0xF900, 0x20000, 7)]
    texts = [f"{chr(n)}'s a{chr(n)}1  {chr(n)}" for n in code_points]
    texts += [
        "a" * 100_001,
        " " * 999 + "x",
        "=-" * 700,
        generate_text(0, 800).replace(" ", ""),
    ]
    assert_encoding_matches_reference(tokenizer, library_tokenizer, texts)


@pytest.mark.parametrize(
    "letters", [string.ascii_letters, string.ascii_lowercase, "acgt", "дё中文é"]
)
def test_encode_matches_reference_for_very_long_random_word(
    tokenizer, library_tokenizer, letters
):
    word = "".join(random.Random(0).choices(letters, k=200_000))
    assert_encoding_matches_reference(tokenizer, library_tokenizer, [word])


@settings(deadline=None, database=None)
@given(st.lists(st.integers(90, 260) | st.integers(50_250, 50_260), max_size=8))
def test_decode_matches_reference_for_arbitrary_ids(
    tokenizer, library_tokenizer, token_ids
):
    (actual,) = tokenizer.decode(
        pa.array([token_ids], pa.list_(pa.int32()))
    ).to_pylist()
    assert actual == library_tokenizer.decode(token_ids, skip_special_tokens=False)


def test_handles_null_texts_and_null_ids(spark, tokenizer):
    encoded_df = create_documents_df(spark, [None, "", "!", "!"]).select(
        bpe.encode("text", tokenizer)
    )
    assert rows(encoded_df) == [([],), ([],), ([0],), ([0],)]
    ids_df = frame(
        spark, "ids array<long>", [(None,), ([],), ([0, None, -1, 2**40, 1],)]
    )
    assert rows(ids_df.select(bpe.decode("ids", tokenizer))) == [("",), ("",), ('!"',)]
    assert (
        rows(create_documents_df(spark, []).select(bpe.encode("text", tokenizer))) == []
    )


def test_rejects_unsupported_tokenizer(tokenizer):
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        bpe.ByteBpe.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_sample_corpus_is_encoded_once_and_matches_reference(
    spark, samples, library_tokenizer
):
    data_dir = str(samples / "sf0.01")
    expected = []
    for doc_id, text in rows(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
    ):
        token_ids = library_tokenizer.encode(text, add_special_tokens=False).ids
        hash_inputs = (struct.pack(f"<{len(token_ids)}I", *token_ids), text.encode())
        expected.append(
            (
                doc_id,
                len(token_ids),
                *(hashlib.sha256(x).hexdigest() for x in hash_inputs),
            )
        )
    result = token_round_trip(spark, data_dir)
    assert sorted(rows(result)) == sorted(expected)
    assert get_physical_plan(result).count("makeValid") == 1
    histogram = rows(token_length_histogram(spark, data_dir), "n_tokens", "documents")
    assert dict(histogram) == Counter(length for _, length, _, _ in expected)


def test_histogram_yields_totals_quantiles_and_truncation_losses(
    spark, tokenizer, library_tokenizer
):
    texts = [
        None,
        "",
        generate_text(0, 30_000),
        *(generate_text(n % 7, n % 7 * 3) for n in range(47)),
    ]
    lengths = sorted(len(library_tokenizer.encode(text or "").ids) for text in texts)
    histogram = compute_length_histogram(create_documents_df(spark, texts), tokenizer)
    assert rows(compute_token_totals(histogram)) == [(50, sum(lengths), lengths[-1])]
    assert sorted(rows(histogram, "n_tokens", "share_at_most", "truncated_tokens")) == [
        (
            limit,
            sum(n <= limit for n in lengths) / 50,
            sum(min(n, limit) for n in lengths),
        )
        for limit in sorted(set(lengths))
    ]
    assert sorted(
        rows(compute_length_quantiles(histogram, [n / 100 for n in range(101)]))
    ) == [
        (n / 100, lengths[max(math.ceil(Fraction(n, 100) * 50) - 1, 0)])
        for n in range(101)
    ]
    limits = [*range(80), lengths[-1], 10**12]
    retained_tokens = {limit: sum(min(n, limit) for n in lengths) for limit in limits}
    assert sorted(rows(compute_truncation_losses(histogram, limits))) == [
        (
            limit,
            sum(n > limit for n in lengths),
            retained_tokens[limit],
            sum(lengths) - retained_tokens[limit],
        )
        for limit in limits
    ]


def test_empty_input_yields_empty_histogram_and_zero_totals(spark, tokenizer):
    histogram = compute_length_histogram(create_documents_df(spark, []), tokenizer)
    assert rows(histogram) == rows(compute_length_quantiles(histogram, [0.5])) == []
    assert rows(compute_token_totals(histogram)) == [(0, 0, 0)]
