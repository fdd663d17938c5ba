"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes a SparkSession, the previous stage's output and the corpus directory, which also
contains ``labels`` and ``benchmark``. All stages except the last preserve their input columns, and
all accept empty input. Usage: ``python corpus_pipeline.py FOLDER OUTPUT``.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcask.llm.decontamination import remove_overlaps
from starcask.llm.documents import read_table
from starcask.llm.jaccard import drop_near_duplicates
from starcask.llm.lines import deduplicate_lines
from starcask.llm.mixing import mix_sources, assign_cyclic_weights
from starcask.llm.quality import fit_quality_model, score_quality
from starcask.llm.queries import MIN_QUALITY
from starcask.session import build_session
from starcask.sources.folders import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier. Without labels, all are kept.

    Null text is scored as empty text, and duplicate rows are scored independently.
    """
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    scored = score_quality(docs.select("text", F.struct("*").alias("row")), model)
    return scored.filter(F.col("score") >= MIN_QUALITY).select("row.*")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping each only in its first document. Emptied rows are retained.

    If an ``n_chars`` column exists, it is recomputed for documents that had lines removed.
    """
    deduped = deduplicate_lines(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        is_modified = F.col("n_dropped") > 0
        row = row.withField(
            "n_chars", F.when(is_modified, length).otherwise(F.col("row.n_chars"))
        )
    return deduped.select(row.alias("row")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates.

    Documents are clustered at 80% Jaccard similarity of five-word shingles. Documents with no words
    are all kept. Rows with a null id are dropped, and duplicate ids are reduced to one row.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that quote a benchmark item, since the surrounding text may contain the answer.

    Rows with null or empty text are kept.
    """
    return remove_overlaps(docs, read_table(spark, sf_dir, "benchmark"), max_share=0)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to cyclic source weights of 1, 2 and 3, and add a ``copy`` column.

    Rows with no words or a null id are dropped, and duplicate ids are counted once.
    """
    return mix_sources(docs, assign_cyclic_weights(docs))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing intermediate results as shared Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    for stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn a folder's documents into a training mix."
    )
    parser.add_argument(
        "folder", help="holds documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="a new folder for the mix")
    options = parser.parse_args()
    run(build_session(), options.folder).write.parquet(options.output)
