"""Queries that run each operator on a corpus directory and summarize the results per row.

The directory contains the Parquet tables ``documents``, ``labels``, ``benchmark`` and
``embeddings``. Texts and lists are reported as SHA-256 digests so that runs are easy to compare.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcask.llm.chat import (
    format_conversations,
    find_long_conversations,
    parse_marked_turns,
    map_partition_rows,
    unescape,
)
from starcask.llm.decontamination import find_overlaps
from starcask.llm.documents import read_table
from starcask.llm.jaccard import SimilarityConfig, find_similarity_groups
from starcask.llm.language import (
    fit_language_model,
    identify_languages,
    read_vocabulary,
)
from starcask.llm.license_texts import LICENSE_TEMPLATES
from starcask.llm.licenses import scan_licenses
from starcask.llm.lines import deduplicate_lines
from starcask.llm.mixing import plan_mix, assign_cyclic_weights
from starcask.llm.pii import find_personal_data, fit_tagger
from starcask.llm.pii_examples import generate_synthetic_examples
from starcask.llm.pii_rules import RULE_KINDS
from starcask.llm.quality import fit_quality_model, score_quality
from starcask.llm.search import quantize, find_top_matches
from starcask.operators.joins import join_groups

MIN_QUALITY = 0.3
# Phrases that explicitly name a license.
LICENSE_PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 20% of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document and count the rule-based matches by kind."""

    def serialize_spans(spans_col: str) -> Column:
        return F.array_join(
            F.transform(
                spans_col,
                lambda span: F.concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span.kind == kind)).cast("long")

    docs = read_table(spark, data_dir, "documents")
    tagged = find_personal_data(docs, fit_tagger(generate_synthetic_examples(spark)))
    return tagged.withColumn(
        "base", F.filter("spans", lambda span: span.by_rule)
    ).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in RULE_KINDS),
        F.sha2(serialize_spans("base"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss spans parsed back from the output.

    A conversation's examples are hashed incrementally, in order, and are never buffered together.
    Only long conversations have multiple examples, so only those need a second shuffle.
    """

    def hash_conversations(examples: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, conv_examples in groupby(examples, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = total_chars = 0
            for _, formatted, loss_spans in conv_examples:
                total_chars += len(formatted)
                for role, text in parse_marked_turns(formatted):
                    n_turns += 1
                    turns_hash.update(f"{role}\n{text}\n".encode())
                for span in loss_spans:
                    text = unescape(formatted[span["text_start"] : span["text_end"]])
                    loss_chars += len(text)
                    loss_hash.update(text.encode())
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), total_chars

    loss_spans = F.filter("spans", lambda span: span.in_loss).alias("masked")
    turns, long_convs = turns.select(
        "conv_id", "turn", "role", "text"
    ), find_long_conversations(turns)
    short_examples, long_examples = (
        format_conversations(join_groups(turns, long_convs, ["conv_id"], how))
        for how in ("anti", "semi")
    )
    long_sorted = long_examples.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "part"
    )
    examples = short_examples.union(long_sorted).select(
        "conv_id", "formatted", loss_spans
    )
    schema = """conv_id long, n_turns long, turns_sha256 string,
                 loss_chars long, loss_sha256 string, formatted_chars long"""
    return map_partition_rows(examples, hash_conversations, schema)


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents linked by at least 85% Jaccard similarity on 4-word shingles."""
    return find_similarity_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(4, 85)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix the size of the corpus, with source weights cycling through 1, 2 and 3."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs)).drop("source")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbors by inner product for every 100th embedding, excluding itself."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return find_top_matches(vectors.filter("id % 100 = 0"), vectors).withColumnRenamed(
        "id", "vec_id"
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_overlaps(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate lines dropped from each document and hash the remaining text."""
    text_hash = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    deduplicated = deduplicate_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "n_lines", "n_dropped", text_hash)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document and report the positions of `LICENSE_PHRASES` matches.

    ``score`` is the highest fraction of any license template matched in the document, or 0.
    """

    def format_labels(licenses_col: str) -> Column:
        return F.array_join(
            F.sort_array(F.array_distinct(F.col(licenses_col)["label"])), ","
        )

    def is_phrase(match: Column) -> Column:
        return match["label"].isin(list(LICENSE_PHRASES)) & (match["template"] == 0)

    overrides = {
        label: [text, *LICENSE_TEMPLATES[label]]
        for label, text in LICENSE_PHRASES.items()
    }
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents"), LICENSE_TEMPLATES | overrides
    )
    template_matches = F.filter("licenses", lambda match: ~is_phrase(match))
    return scanned.withColumn("base", F.filter("licenses", is_phrase)).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("licenses").alias("labels"),
        F.coalesce(F.array_max(template_matches["score"]), F.lit(0.0)).alias("score"),
    )


def document_languages(
    spark: SparkSession, data_dir: str, vocabulary_file: str | None = None
) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(4) == 2
    model = fit_language_model(docs.filter(~held_out), read_vocabulary(vocabulary_file))
    predictions = identify_languages(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
