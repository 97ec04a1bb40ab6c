"""Builders for the small synthetic corpora used to test the text operators."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isohyet.operators.frames import create_local_df
from tests.comparison import assert_same_rows, to_tuples

LONG_TEXT = " ".join(f"w{i * 7919 % 100_003}" for i in range(180_000))
# Covers null and duplicate ids, duplicate rows, unusual characters, and null, empty, blank or very long texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One short text"),
    (4, "One short text"),
    (-5, "one  SHORT\ntext"),
    (None, "A row without an id"),
    (None, None),
    (6, "Ünï\u00a0code \x00 İ ß 日本語 😀 ▁<unk>"),
    (2**62, LONG_TEXT),
]
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = "score kept row row_key node root digest label draw bucket position record size string spans verdict host"


def table(rows: Iterable[Sequence], schema: str) -> DataFrame:
    return create_local_df(SparkSession.active(), rows, schema).coalesce(2)


def make_documents_df(rows: Iterable[Sequence] = ()) -> DataFrame:
    return table(rows, "doc_id long, text string")


def make_documents_from_texts(texts: Iterable[str | None]) -> DataFrame:
    return make_documents_df(enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMNS.split(), "odd.name"]}
    )


def make_random_words(
    rng: random.Random, length: int, vocab_size: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    edited_words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited_words[index] = f"x{rng.randrange(10**9)}"
    return edited_words


def collect_ordered_by_id(df: DataFrame, column: str) -> list:
    return [
        value
        for _, value in sorted(
            to_tuples(df.select("doc_id", column)), key=lambda row: row[0]
        )
    ]


def write_input_tables(data_dir: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        duckdb.from_arrow(df.toArrow()).to_parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        expected = connection.sql(sql).to_arrow_table()
    assert_same_rows(result_df.select(*expected.column_names), to_tuples(expected))


def get_holdout_predictions(
    scored_df: DataFrame, data_dir: str, label_col: str
) -> list[tuple[int, int]]:
    """Return a (label, prediction) pair for each labelled document held out from training."""
    labels_df = scored_df.sparkSession.read.parquet(f"{data_dir}/labels.parquet")
    return to_tuples(
        scored_df.filter("held_out")
        .join(labels_df, "doc_id")
        .select(label_col, "predicted")
        .dropna()
    )
