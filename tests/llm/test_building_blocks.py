"""Tests for the array, text, task and sampling helpers shared by all corpus operators."""

import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parcelscope.llm.arrays import RaggedArray, SpanHasher, mix64
from parcelscope.llm.bloom import build_bloom_filter
from parcelscope.llm.selection import is_held_out, sample_training_data
from parcelscope.llm.tasks import (
    make_arrow_udf,
    map_groups,
    map_texts,
    iter_text_slices,
    limit_arrow_batch_size,
)
from parcelscope.llm.texts import Words, to_code_points
from tests.support import configured, frame, rows

property_test_settings = settings(deadline=None, database=None)


@property_test_settings
@given(st.lists(st.text("aB é,\0中", max_size=9), max_size=6))
def test_extracts_words_and_code_points_from_sliced_array(texts):
    column = pa.array(["skipped", *texts], pa.string())[1:]
    code_points = to_code_points(column)
    words = Words.split(column, b" ,")
    assert ["".join(map(chr, code_points[row])) for row in range(len(texts))] == texts
    word_indices = RaggedArray(
        np.arange(len(words.hashes.values)), words.hashes.offsets
    )
    assert words.spell(word_indices).to_pylist() == [
        re.findall("[^ ,]+", t.lower()) for t in texts
    ]


@property_test_settings
@given(st.lists(st.integers(0, 2), max_size=12))
def test_span_hashes_match_iff_contents_are_equal(symbols):
    spans = [
        (start, end) for end in range(len(symbols) + 1) for start in range(end + 1)
    ]
    hashes = SpanHasher(np.array(symbols, np.uint8))(*np.array(spans).T).tolist()
    contents = [tuple(symbols[start:end]) for start, end in spans]
    assert len(set(hashes)) == len(set(contents)) == len(set(zip(hashes, contents)))


def test_text_slices_preserve_whole_texts_and_order():
    texts = ["", "x" * 5_000, *["y" * 100] * 30]
    slices = [
        text_slice.to_pylist()
        for text_slice in iter_text_slices(pa.array(texts), 1_000)
    ]
    assert sum(slices, []) == texts
    assert all(sum(map(len, text_slice[:-1])) <= 1_000 for text_slice in slices)


def test_map_texts_replaces_nulls_and_invalid_utf8(spark):
    # The second value is deliberately invalid UTF-8.
    raw_df = frame(spark, "text binary", [(None,), (b"a\xffb",)])
    assert rows(raw_df.select(map_texts(lambda texts: texts, "text", "string"))) == [
        ("",),
        ("a�b",),
    ]


def test_arrow_batch_limit_caps_batch_size_and_respects_user_config(spark):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    limit_arrow_batch_size(session)
    texts_df = session.range(2_000, numPartitions=1).select(
        F.rpad("id", 10_000, "x").alias("text")
    )
    batch_bytes_udf = make_arrow_udf(
        lambda batch: pa.repeat(batch.nbytes, len(batch)), "long"
    )
    assert texts_df.agg(F.max(batch_bytes_udf("text"))).first()[0] < 5 << 20
    session.conf.set(config_key, "99m")
    limit_arrow_batch_size(session)
    assert session.conf.get(config_key) == "99m"


def test_map_groups_does_not_split_groups_across_arrow_batches(spark):
    def count_group_rows(batch, offsets):
        return pa.record_batch(
            {"key": batch["key"].take(offsets[:-1]), "n": np.diff(offsets)}
        )

    keyed_df = spark.range(100).select(F.floor(F.sqrt("id")).alias("key"))
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        actual = rows(
            map_groups(keyed_df, ["key"], count_group_rows, "key long, n long")
        )
    assert sorted(actual) == [(key, 2 * key + 1) for key in range(10)]


def test_holdout_split_uses_crc32_of_id_modulo_five(spark):
    ids = [None, *range(-5, 40)]
    actual = rows(frame(spark, "doc_id long", zip(ids)).select(is_held_out("doc_id")))
    assert actual == [(n is None or zlib.crc32(str(n).encode()) % 5 == 0,) for n in ids]


def test_sampling_respects_byte_budget_and_keeps_all_rare_label_rows(spark):
    label = F.when(F.col("id") < 10, "rare").otherwise("common").alias("label")
    size = F.when(F.col("id") == 10, 10**9).otherwise(1_000).alias("n_bytes")
    docs_df = spark.range(20_000).select(F.col("id").alias("doc_id"), label, size)
    by_label = sample_training_data(docs_df, 400_000, max_labels=2).groupBy("label")
    (_, common_bytes, common_weight), rare_row = sorted(
        rows(by_label.agg(F.sum("n_bytes"), F.sum("weight")))
    )
    assert 100_000 < common_bytes <= 200_000 and common_weight == pytest.approx(19_990)
    assert rare_row == ("rare", 10_000, 10.0)
    with pytest.raises(ValueError, match="more than 1 labels"):
        sample_training_data(docs_df, 400_000, max_labels=1)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = mix64(np.arange(50_000)).view(np.int64)
    bloom_filter = build_bloom_filter(
        frame(spark, "h long", zip(hashes[:5_000].tolist())), 5_000
    )
    assert bloom_filter.might_hold(hashes[:5_000]).all()
    assert bloom_filter.might_hold(hashes[5_000:]).mean() < 0.002
