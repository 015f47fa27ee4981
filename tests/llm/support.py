"""Synthetic edge-case documents and helpers for building test DataFrames."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reeltally.llm.kernels.arrays import Ragged
from reeltally.sources.tables import table_path

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "result score digest node size label page seeds row_key n_tokens count start secrets payload"
).split()


def generate_text(n_words: int, seed: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate a text of random words that rarely repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "word",
    "Two  WORDS",
    "two\nwords\n",
    "12345 !!! ---",
    "nul\x00byte and\x1cseparator\x85and\xa0other   spaces　 \n",
    "naïve café, Straße İstanbul 🙂🙂 é 漢字かな交じり文。Привет, мир!",
    "it's we'll 'tis <|endoftext|> x<|endoftext|>'s <|endoftext| ▁mark",
    "a" * 40_000,
    "ha " * 5_000,
    "line one\n\n \nline one\r\nline one\n \n",
    generate_text(30_000, seed=0),
]

# Includes a duplicate row, an id with two texts, null ids, and the minimum and maximum 64-bit ids.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "word"),
    (4, "another text under a used id"),
    (None, "a text without an id"),
    (None, None),
    (-(2**63), "lowest"),
    (2**63 - 1, "highest"),
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame of id, text and `extra_schema` columns, plus one per conflicting name."""
    df = spark.createDataFrame(
        list(rows), f"doc_id bigint, text string{extra_schema}"
    ).coalesce(3)
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMN_NAMES})


def texts_to_ragged(texts: Iterable[str | None]) -> Ragged:
    """Convert texts to the ragged byte array that kernels take as input."""
    return Ragged.of_bytes(pa.array(list(texts), pa.string()))


def split_on_whitespace(text: str | None) -> list[str]:
    """Split `text` on ASCII whitespace only."""
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def read_dataset_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a table in `data_dir` as a list of tuples."""
    arrow_table = pq.read_table(table_path(data_dir, table_name))
    return list(zip(*(arrow_table[name].to_pylist() for name in columns)))
