"""Builders for small test corpora. All text in these tests is synthetic."""

import os
import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedlake.llm.documents import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "\n\nno break and\x1cno\x85split \r\n",
    "É é é 😀 漢字 \x00 ΟΔΟΣ İ",
]

# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "doc",
    "row",
    "line",
    "node",
    "key",
    "rank",
    "count",
    "_found0",
    "_scanned0",
    "a.b c",
)


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_dataframe(spark, schema, rows).coalesce(3)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, "doc_id long, text string", rows)


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in (*CLASHING_COLUMNS, *extra_columns)}
    )


def clashing_columns_preserved(rows: Iterable) -> bool:
    return all(row[name] == "mine" for row in rows for name in CLASHING_COLUMNS)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    """Generate random alphabetic words with a Zipf-like frequency distribution."""
    ranks = (int(vocabulary ** rng.random()) for _ in range(n_words))
    digits_to_letters = str.maketrans("0123456789", "aeioubdlrs")
    return " ".join("w" + str(rank).translate(digits_to_letters) for rank in ranks)


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def sample_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        Path(data_dir, f"{name}.parquet"), columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values(), strict=True))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
