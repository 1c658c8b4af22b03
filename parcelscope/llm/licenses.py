"""Detect each file's license from its own notice or the nearest ancestor license file.

Notices and license files are matched to templates by cosine similarity of sparse TF-IDF vectors,
computed as a join on terms. Inheritance is resolved by joining directories to their ancestors.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelscope.llm.license_notices import TERM_PATTERN, NoticeFinder, tokenize_words
from parcelscope.llm.license_templates import PROPRIETARY, TEMPLATES
from parcelscope.llm.tasks import sanitize_text, map_texts
from parcelscope.operators.joins import lookup
from parcelscope.workspace import materialize, scratch

_LICENSE_FILE_PATTERN = r"(?i)^((un)?licen[cs]e|copying|copyright)([-._].*)?$"
_PARAGRAPH_END = r"\n\s*\n"
# Minimum cosine similarity for a license file's first paragraph to count as the license heading.
_HEADING_SIMILARITY = 0.9
_MAX_TEMPLATE_CHARACTERS = 10_000_000
_POSTING_TYPE = pa.struct(
    {"template": pa.int32(), "license": pa.string(), "weight": pa.float64()}
)
_INDEX_SCHEMA = pa.schema(
    {"term": pa.string(), "idf": pa.float64(), "postings": pa.list_(_POSTING_TYPE)}
)

_Vector = dict[str, float]


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Detect the `license` of every row in `files` (`doc_id`, `path`, `text`).

    `origin` is 'own' for a notice anywhere in the file, 'inherited' for a recognized license file
    in the same or nearest ancestor directory, and otherwise 'none', with null license columns.
    `license_path` is the file where the license was found, and `similarity` is its cosine
    similarity to the template.

    A license file's heading takes precedence over other licenses mentioned in its body. Otherwise,
    matches are ranked by amount of matching text, then by license name; a bare "All rights
    reserved" ranks below any license. Paths are '/'-separated, and empty and '.' segments are
    ignored. A null text has no notice, and a file with a null path neither inherits nor propagates
    a license. Duplicate rows are preserved, empty input returns no rows, and other columns are
    ignored.

    Args:
        templates: Pairs of (license name, template text). A license may have several templates.
    """
    spark = files.sparkSession
    parts = F.filter(
        F.split(F.col("path").cast("string"), "/"), lambda part: ~part.isin("", ".")
    )
    is_license_file = F.coalesce(
        F.get(F.reverse(parts), 0).rlike(_LICENSE_FILE_PATTERN), F.lit(False)
    )
    vectors, idf = _template_vectors(templates)
    finder = NoticeFinder.of(vectors, idf, min_similarity)
    parsed = files.select(
        "doc_id",
        "path",
        F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0))).alias("directory"),
        is_license_file.alias("is_license_file"),
        map_texts(finder.find_all, "text", "array<string>").alias("notices"),
        sanitize_text("text").alias("text"),
    )
    with scratch(spark) as persist:
        # Materializing makes the generated row IDs stable, so they can distinguish duplicate rows.
        new_columns = {
            "passages": _candidate_passages(),
            "row": F.monotonically_increasing_id(),
        }
        parsed = persist(parsed.withColumns(new_columns).drop("text", "notices"))
        exploded = F.posexplode("passages").alias("place", "passage")
        passages = parsed.select("row", "is_license_file", exploded)
        passages = passages.withColumn("key", F.unhex(F.sha2("passage", 256)))
        unique_passages = passages.select("key", "passage").distinct()
        index = _build_inverted_index(
            spark, [name for name, _ in templates], vectors, idf
        )
        matches = persist(_match_templates(unique_passages, index, min_similarity))
        file_matches = lookup(
            passages.drop("passage"), matches, ["key"], spread_by="row"
        )
        # Passages overlap, so report the similarity of the one with the least unrelated text.
        file_matches = file_matches.groupBy("row", "match.template").agg(
            F.min(_ranked_match()).alias("own"),
            F.max("match.similarity").alias("closest"),
        )
        template_match = F.col("own").withField("similarity", F.col("closest"))
        file_matches = file_matches.groupBy("row").agg(
            F.min(template_match).alias("own")
        )
        scanned = persist(parsed.drop("passages").join(file_matches, "row", "left"))

        nearest_licenses = persist(_nearest_license_files(scanned))
        resolved = lookup(
            scanned, nearest_licenses, ["directory"], spread_by="row", how="left"
        )
        has_own = F.isnotnull("own")
        match = F.coalesce("own", "above.own")
        origin = (
            F.when(has_own, "own")
            .when(F.isnotnull("above"), "inherited")
            .otherwise("none")
        )
        return materialize(
            resolved.select(
                "doc_id",
                "path",
                match["license"].alias("license"),
                match["similarity"].alias("similarity"),
                origin.alias("origin"),
                F.when(has_own, F.col("path"))
                .otherwise(F.col("above.path"))
                .alias("license_path"),
            )
        )


def _candidate_passages() -> Column:
    """Return the passages to match against the templates: a file's candidate `notices`.

    For a license file, these are preceded by its paragraphs and then its full text.
    """
    file_passages = F.array_append(F.split("text", _PARAGRAPH_END), F.col("text"))
    passages = F.concat(
        F.when(F.col("is_license_file"), file_passages).otherwise(F.array()), "notices"
    )
    return F.array_except(
        F.transform(passages, lambda text: F.btrim(text, F.lit("\n "))), F.lit([""])
    )


def _term_counts(passages: DataFrame) -> DataFrame:
    """Count unigrams and bigrams per passage `key`, returning 1 + log(count) as `tf`."""
    tokens = passages.withColumn(
        "words", F.regexp_extract_all(F.lower("passage"), F.lit(TERM_PATTERN), 0)
    )
    next_words = F.slice("words", 2, F.size("words"))
    bigrams = F.zip_with(
        "words", next_words, lambda left, right: F.concat(left, F.lit(" "), right)
    )
    terms = tokens.select(
        "key", F.explode(F.concat("words", F.array_compact(bigrams))).alias("term")
    )
    return terms.groupBy("key", "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _template_vectors(
    templates: Sequence[tuple[str, str]],
) -> tuple[list[_Vector], _Vector]:
    """Return the L2-normalized TF-IDF vector of each template and the IDF of each term."""
    if sum(len(text) for _, text in templates) > _MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"Templates of over {_MAX_TEMPLATE_CHARACTERS} characters are too many"
        )
    tokenized = (tokenize_words(text) for _, text in templates)
    term_counts = [
        Counter([*words, *map(" ".join, pairwise(words))]) for words in tokenized
    ]
    doc_freqs = Counter(term for counts in term_counts for term in counts)
    idf = {term: 1 + math.log(len(templates) / n) for term, n in doc_freqs.items()}
    vectors = []
    for counts in term_counts:
        vector = {term: (1 + math.log(n)) * idf[term] for term, n in counts.items()}
        norm = math.hypot(*vector.values())
        vectors.append({term: value / norm for term, value in vector.items()})
    return vectors, idf


def _build_inverted_index(
    spark: SparkSession, names: Sequence[str], vectors: Sequence[_Vector], idf: _Vector
) -> DataFrame:
    """Build a broadcast index of each term's `idf` and its `weight` in each template vector."""
    postings = defaultdict(list)
    for template_id, (name, vector) in enumerate(zip(names, vectors)):
        for term, weight in vector.items():
            postings[term].append((template_id, name, weight))
    index = [dict(term=term, idf=idf[term], postings=postings[term]) for term in idf]
    return F.broadcast(
        spark.createDataFrame(pa.Table.from_pylist(index, _INDEX_SCHEMA))
    )


def _match_templates(
    passages: DataFrame, index: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the best `match`, if any, for each passage `key`. Match structs sort best first.

    Out-of-vocabulary terms, such as names and years, get the minimum IDF of 1.
    """
    terms = _term_counts(passages.repartition("key")).join(index, "term", "left")
    terms = terms.withColumn("value", F.col("tf") * F.coalesce("idf", F.lit(1.0)))
    norm = F.sqrt(F.sum(F.col("value") ** 2).over(Window.partitionBy("key")))
    products = terms.withColumn("norm", norm).select(
        "key", "norm", "value", F.inline("postings")
    )
    dot = F.sum(F.col("value") * F.col("weight"))
    # Round so that floating-point summation order does not affect tie-breaking.
    scored = products.groupBy("key", "norm", "template", "license").agg(
        F.round(-dot, 9).alias("order"),
        F.round(dot / F.col("norm"), 9).alias("similarity"),
    )
    is_proprietary = (F.col("license") == PROPRIETARY).alias("yields")
    candidates = scored.filter(F.col("similarity") >= min_similarity).groupBy("key")
    match = F.struct(is_proprietary, "order", "license", "similarity", "template")
    return candidates.agg(F.min(match).alias("match"))


def _ranked_match() -> Column:
    """Return a passage's `match` as a struct that sorts the file's highest-priority match first."""
    is_first_paragraph = F.col("is_license_file") & (F.col("place") == 0)
    is_body = ~(is_first_paragraph & (F.col("match.similarity") >= _HEADING_SIMILARITY))
    tiebreakers = ("match.order", "match.license", "match.similarity")
    return F.struct("match.yields", is_body.alias("is_body"), *tiebreakers)


def _nearest_license_files(scanned: DataFrame) -> DataFrame:
    """Return the match and path of the nearest license file for each `directory`, as `above`."""
    license_files = scanned.filter("is_license_file AND own IS NOT NULL")
    license_files = license_files.groupBy(F.col("directory").alias("ancestor"))
    license_files = license_files.agg(F.min(F.struct("own", "path")).alias("above"))
    depths = F.explode(F.sequence(F.lit(0), F.size("directory")))
    ancestors = (
        scanned.select("directory").dropna().distinct().withColumn("depth", depths)
    )
    ancestors = ancestors.withColumn(
        "ancestor", F.slice("directory", 1, F.col("depth"))
    )
    joined = lookup(ancestors, license_files, ["ancestor"], spread_by="directory")
    return joined.groupBy("directory").agg(F.max_by("above", "depth").alias("above"))
