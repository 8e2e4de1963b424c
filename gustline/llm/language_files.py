"""Save and load a fitted language classifier so that a whole corpus is labelled by the same model.

A model is stored as one Parquet row. Its size depends on the landmarks and languages, not the corpus.
"""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from gustline.llm.arrays import arrow_schema
from gustline.llm.language_id import LandmarkIndex, LanguageModel

_MODEL_SCHEMA = "languages array<string>, longest int, arrays binary"


def save_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Write the model to a new folder on any file system supported by Spark."""
    buffer = io.BytesIO()
    if model.languages:
        np.savez(buffer, weights=model.weights, **vars(model.landmarks))
    columns = [[model.languages], [model.longest], [buffer.getvalue()]]
    spark.createDataFrame(pa.table(columns, arrow_schema(_MODEL_SCHEMA))).coalesce(
        1
    ).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model written by `save_model`. Pickle is disabled, so the file cannot execute code."""
    rows = spark.read.schema(_MODEL_SCHEMA).parquet(path).dropna().take(2)
    if len(rows) != 1:
        raise ValueError(f"{path} does not hold one language model")
    languages, longest, npz_bytes = rows[0]
    if not languages:
        return LanguageModel((), longest)
    arrays = dict(np.load(io.BytesIO(npz_bytes), allow_pickle=False))
    weights = arrays.pop("weights")
    return LanguageModel(tuple(languages), longest, LandmarkIndex(**arrays), weights)
