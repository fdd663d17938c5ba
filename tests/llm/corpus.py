"""Helpers for building and checking small test corpora. All texts are synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparison import STATEMENTS, assert_same_table
from tests.tables import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "\t\r\n\x0b\x0c",
    "x",
    "É",
    "😀 😀",
    "a\x00b",
    "a b",
    "?!",
]
# Column names that operators use internally, plus one that needs quoting.
INTERNAL_COLUMN_NAMES = """
    row order set line position hash_high text_hash keep count size band odds rank shingles block
    root links draw good features found digest stays language word a.b
""".split()


def documents(spark: SparkSession, texts) -> DataFrame:
    """Create a multi-partition DataFrame of texts with sequential IDs starting at 0."""
    return make_df(spark, "doc_id long, text string", enumerate(texts)).repartition(3)


def with_colliding_columns(docs_df: DataFrame, *extra_names: str) -> DataFrame:
    """Add a sentinel string column for each internal column name and each of ``extra_names``."""
    return docs_df.withColumns(
        {name: F.lit("theirs") for name in (*INTERNAL_COLUMN_NAMES, *extra_names)}
    )


def assert_passed_through(df: DataFrame) -> None:
    """Assert that columns with internal names keep the values set by `with_colliding_columns`."""
    rows = df.collect()
    assert rows and {row[name] for row in rows for name in INTERNAL_COLUMN_NAMES} == {
        "theirs"
    }


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect values ordered by ``doc_id``: scalars for one column, tuples for several."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1:] if columns[1:] else row[1] for row in rows]


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating None as an empty string."""
    return (text or "").encode().lower().decode()


def plain_words(text: str | None) -> list[str]:
    """Tokenize ASCII-lowercased text into runs of digits, letters and non-ASCII characters."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def generate_random_text(
    rng: random.Random, num_words: int, vocab_size: int = 5_000
) -> str:
    """Generate a text of ``num_words`` random words from a vocabulary of ``vocab_size``."""
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def write_corpus(output_dir: Path, **tables: pa.Table) -> str:
    """Write each table to ``output_dir`` as Parquet and return the directory path."""
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def make_text_table(texts, key: str = "doc_id") -> pa.Table:
    """Create an Arrow table of texts with sequential IDs starting at 0."""
    ids = pa.array(range(len(texts)), pa.int64())
    return pa.table({key: ids, "text": pa.array(texts, pa.string())})


def assert_matches_sql(
    spark: SparkSession, query, data_dir: str, statement: str = ""
) -> None:
    """Assert that a query matches its reference SQL run by DuckDB on the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        expected = connection.sql(
            statement or STATEMENTS[query.__name__]
        ).to_arrow_table()
    assert_same_table(query(spark, data_dir), expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
