"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from leafleague.llm.tables import CORPUS_TABLES
from tests.support import create_df, get_physical_plan

_SYLLABLES = "ka lo mi ren tus va ne dor pi sel un é".split()
_ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}


def prose(words: int, seed: int = 0) -> str:
    """Generate text with the given number of synthetic words, twelve per line."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    ]
    return "\n".join(
        " ".join(tokens[start : start + 12]) for start in range(0, words, 12)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "  three  spaced   words ",
    "a a a a a a a a",
    "same line\nsame line\n\n \n \nsame line \nsame line",
    "no\u00a0break\u2003em\u3000wide \u00a0 \x85 \x1c end\x00nul",
    "ÉCOLE İstanbul ǅ ß 𝒳 😀😀 日本語のテキスト e\u0301",
    "it's they'll 'quoted' I'M 12345 3.14 #*$%&|<> ##",
    "<|endoftext|> a<|endoftext|>b <s></s> <unk> ▁ ▁▁x <0x41>",
    "x" * 70_000,
    prose(300),
    prose(300),
    prose(200_000, seed=1),
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return create_df(spark, list(enumerate(texts)), "doc_id bigint, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    names = [
        "row",
        "key",
        "size",
        "count",
        "n_words",
        "fingerprint",
        "leaks",
        "copies",
        "a.b`c",
    ]
    return df.selectExpr(
        "*", *(f"'mine' AS `{name.replace('`', '``')}`" for name in names)
    )


def save_corpus(directory: Path, **tables: Iterable[Sequence]) -> str:
    """Write corpus tables as Parquet. Rows follow the table schema and may omit trailing columns."""
    for table, rows in tables.items():
        schema = pa.schema(
            {name: _ARROW_TYPES[dtype] for name, dtype in CORPUS_TABLES[table].items()}
        )
        records = [dict(zip(schema.names, row, strict=False)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), directory / f"{table}.parquet"
        )
    return str(directory)


def read_texts(data_dir: str, table: str = "documents") -> dict[int, str]:
    """Return a table's texts keyed by ID, replacing nulls with empty strings."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(
        zip(
            arrow_table[0].to_pylist(),
            arrow_table["text"].fill_null("").to_pylist(),
            strict=True,
        )
    )


def uses_python_worker(df: DataFrame) -> bool:
    """Return whether the physical plan contains an operator that runs in a Python worker."""
    return any(
        marker in get_physical_plan(df) for marker in ("Python", "InArrow", "InPandas")
    )
