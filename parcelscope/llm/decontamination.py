"""Detect benchmark contamination in training documents using winnowing.

Documents and benchmark items are reduced to anchors: fingerprints with a few words of context. The
anchors are joined and each match is expanded to the full windows around it, so the result is exact
without shuffling the full text. A Bloom filter of the benchmark fingerprints drops nearly all
anchors of uncontaminated text before the join.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.llm.bloom import build_bloom_filter
from parcelscope.llm.selection import exclude_by_ids
from parcelscope.llm.tasks import map_texts
from parcelscope.llm.winnowing import WINNOWED_TYPE, Winnower
from parcelscope.operators.joins import lookup
from parcelscope.workspace import Materializer, materialize, scratch

_CONTEXT_COLUMNS = ("fingerprint", "span", "before", "gram", "after")
_WINDOW_COLUMNS = ("back", "window")


def benchmark_overlap(
    docs_df: DataFrame,
    items_df: DataFrame,
    winnower: Winnower = Winnower(),
    min_hit_pct: int = 5,
) -> DataFrame:
    """Measure each document's (`doc_id`, `text`) overlap with benchmark items (`item_id`, `text`).

    Text is split into words on ASCII punctuation and whitespace, and A to Z are lowercased. An
    item's windows are its n-grams of `window_words` words, or the whole item if it is shorter.

    Returns one row per row of `docs_df`, including duplicates, with its `doc_id` and:

    - `n_words`: the word count, which is zero for null text.
    - `n_hit`: the number of words covered by a matching window.
    - `spans`: the matched ranges, each with a `start` and an `end` as zero-based word offsets.
    - `item_ids`: the ids of the matching items, in ascending order.
    - `contaminated`: whether at least one word and at least `min_hit_pct` percent of words match.

    Duplicate item ids are listed once. Items with a null id still match but are not listed. If
    `items_df` is empty, nothing matches. Texts are never truncated, and other columns are ignored.
    """
    with scratch(docs_df.sparkSession) as materializer:
        winnowed = map_texts(winnower.item_anchors, "text", WINNOWED_TYPE)
        item_anchors_df = materializer(
            items_df.select("item_id", F.inline(winnowed["anchors"]))
        )
        anchor_count, window_sizes = item_anchors_df.agg(
            F.count("*"), F.collect_set("span")
        ).first()
        bloom_filter = build_bloom_filter(
            item_anchors_df.select("fingerprint"), anchor_count
        )

        extract_anchors = partial(
            winnower.document_anchors, sorted(window_sizes), bloom_filter
        )
        scanned_df = docs_df.select(
            "doc_id", map_texts(extract_anchors, "text", WINNOWED_TYPE).alias("found")
        )
        # Materialize to keep the generated row ids stable; they distinguish duplicate doc_ids.
        scanned_df = materializer(
            scanned_df.withColumn("row", F.monotonically_increasing_id())
        )
        doc_anchors_df = scanned_df.select("row", F.inline("found.anchors"))
        context_id = _digest(F.to_json(F.struct(*_CONTEXT_COLUMNS)))
        hits_df = materializer(
            _match_anchors(
                doc_anchors_df.withColumn("context", context_id),
                item_anchors_df,
                materializer,
            )
        )

        item_ids_df = hits_df.select(
            "row", F.explode("item_ids").alias("item_id")
        ).groupBy("row")
        item_ids_df = item_ids_df.agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids")
        )
        overlap_df = scanned_df.join(_merge_hit_spans(hits_df), "row", "left").join(
            item_ids_df, "row", "left"
        )
        n_words = F.col("found.n_words")
        n_hit = F.coalesce("n_hit", F.lit(0))
        return materialize(
            overlap_df.select(
                "doc_id",
                n_words,
                n_hit.alias("n_hit"),
                *(
                    F.coalesce(name, F.array()).alias(name)
                    for name in ("spans", "item_ids")
                ),
                ((n_hit > 0) & (100 * n_hit >= min_hit_pct * n_words)).alias(
                    "contaminated"
                ),
            )
        )


def drop_contaminated(
    docs_df: DataFrame,
    items_df: DataFrame,
    winnower: Winnower = Winnower(),
    min_hit_pct: int = 5,
) -> DataFrame:
    """Return the uncontaminated rows of `docs_df`, preserving all columns.

    Rows are keyed by a hash of id and text, so rows with a null or duplicate id are each
    evaluated on their own text.
    """
    row_key = F.xxhash64(docs_df["doc_id"], docs_df["text"])
    keyed_df = docs_df.select(row_key.alias("doc_id"), "text")
    overlap_df = benchmark_overlap(keyed_df, items_df, winnower, min_hit_pct)
    return exclude_by_ids(docs_df, overlap_df.filter("contaminated"), row_key)


def _match_anchors(
    doc_anchors_df: DataFrame, item_anchors_df: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return the `start`, `end` and `item_ids` of each document anchor in a matching window.

    Contexts are deduplicated first, so a passage shared by many documents is expanded only once.
    Each side is expanded separately and then joined on the window hash. This avoids a many-to-many
    join explosion when a k-gram occurs in many documents and items with different surrounding text.
    """
    doc_contexts_df = materializer(
        doc_anchors_df.select("context", *_CONTEXT_COLUMNS).distinct()
    )
    shared_fingerprints_df = materializer(
        doc_contexts_df.select("fingerprint")
        .distinct()
        .intersect(item_anchors_df.select("fingerprint"))
    )
    doc_contexts_df = _expand_to_windows(
        lookup(
            doc_contexts_df,
            shared_fingerprints_df,
            ["fingerprint"],
            spread_by="context",
        )
    )
    item_windows_df = _expand_to_windows(
        lookup(
            item_anchors_df,
            shared_fingerprints_df,
            ["fingerprint"],
            spread_by="item_id",
        )
    )
    item_windows_df = materializer(
        item_windows_df.groupBy(*_WINDOW_COLUMNS).agg(
            F.collect_set("item_id").alias("item_ids")
        )
    )
    matched_df = lookup(
        doc_contexts_df, item_windows_df, _WINDOW_COLUMNS, spread_by="context"
    )
    exploded_df = matched_df.select(
        "context", "back", "ahead", F.explode_outer("item_ids").alias("item_id")
    )
    extents_df = exploded_df.groupBy("context").agg(
        F.max("back").alias("back"),
        F.max("ahead").alias("ahead"),
        F.collect_set("item_id").alias("item_ids"),
    )
    positions_df = doc_anchors_df.select("row", "position", "context")
    hits_df = lookup(
        positions_df, materializer(extents_df), ["context"], spread_by="row"
    )
    start = F.col("position") - F.col("back")
    end = F.col("position") + F.col("ahead")
    return hits_df.select("row", start.alias("start"), end.alias("end"), "item_ids")


def _expand_to_windows(anchors_df: DataFrame) -> DataFrame:
    """Explode each anchor into one row per `window` that contains its k-gram.

    `back` and `ahead` are the window's extent in words before and from the start of the k-gram.
    """
    context_size = F.col("span") - F.size("gram")
    back = F.col("back")
    back_offsets = F.sequence(
        context_size - F.size("after"), F.size("before").cast("long")
    )
    words = F.concat(
        F.slice("before", 1, back), "gram", F.slice("after", 1, context_size - back)
    )
    return anchors_df.withColumn("back", F.explode(back_offsets)).withColumns(
        {"ahead": F.col("span") - back, "window": _digest(F.array_join(words, " "))}
    )


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _merge_hit_spans(hits_df: DataFrame) -> DataFrame:
    """Merge each row's overlapping or adjacent hits into `spans` and count the covered words."""
    window_spec = Window.partitionBy("row").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = hits_df.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    numbered_df = flagged_df.withColumn("span", F.count_if("opens").over(window_spec))
    spans_df = numbered_df.groupBy("row", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans_df.groupBy("row").agg(
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
    )
