"""Small text tables for tests. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.tables import SCHEMAS

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tü va".split()
# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "block bucket count entry hash host ids kept key label path place position rows score shard "
    "size spans start text_hash word"
).split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES, k=rng.randint(1, 3)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from null-padded rows, adding extra columns with conflicting names."""
    num_columns = SCHEMAS[name].count(",") + 1
    df = spark.createDataFrame(
        [(*row, *[None] * num_columns)[:num_columns] for row in rows], SCHEMAS[name]
    )
    return df.select(
        "*", *(F.lit("extra").alias(column) for column in CONFLICTING_COLUMN_NAMES)
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "documents", rows)


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty and very long texts, ties, a duplicate and a null ID."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "one"),
        (5, "Two WORDS"),
        (6, generate_text(6, 60_000)),
        (7, generate_text(7, 80)),
        (7, generate_text(7, 80)),
        (8, generate_text(8, 80)),
        (9, generate_text(8, 80)),
        (-10, "naïve 😀 日本語 \x00 text with odd\x0bspaces"),
        (None, generate_text(11, 30)),
    ]


def filter_rows_with_id(rows: Iterable[tuple]) -> list[tuple[int, str]]:
    return [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after one Arrow batch."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up failure")

    return df.mapInArrow(fail_first_attempt, df.schema)
