"""Cast raw string records and separate valid records from malformed or incomplete ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.feed import TURBINES, Feed, get_lineage_columns
from gustline.functions.casts import strict_cast
from gustline.functions.csv_text import concat_matching_labels
from gustline.operators.rules import REASONS_COLUMN, keep


def typed_column(name: str) -> Column:
    """Return the column that `with_typed_columns` adds for the field `name`."""
    return F.col(f"{name}_typed")


def failed_casts(feed: Feed = TURBINES) -> dict[str, Column]:
    """Map each field to a condition that is true if its cast failed. Blanks are not failures."""
    return {
        name: F.col(name).isNotNull() & typed_column(name).isNull()
        for name in feed.fields
    }


def field_positions(columns: Sequence[str], feed: Feed = TURBINES) -> dict[str, int]:
    """Map each field to its first index in `columns` (case-insensitive), or -1 if missing."""
    first_index = {
        column.lower(): idx for idx, column in reversed(list(enumerate(columns)))
    }
    return {name: first_index.get(name.lower(), -1) for name in feed.fields}


def select_fields_by_name(raw_df: DataFrame, feed: Feed = TURBINES) -> DataFrame:
    """Select the feed's fields and lineage columns from any schema. Missing fields are null."""
    quoted_columns = [f"`{column.replace('`', '``')}`" for column in raw_df.columns]
    fields = [
        (F.col(quoted_columns[idx]) if idx >= 0 else F.lit(None).cast("string")).alias(
            name
        )
        for name, idx in field_positions(raw_df.columns, feed).items()
    ]
    return raw_df.select(*fields, *get_lineage_columns(raw_df))


def with_typed_columns(raw_df: DataFrame, feed: Feed = TURBINES) -> DataFrame:
    """Add a `<field>_typed` column for every field, null where the text is blank or malformed.

    Fields that already have the target type keep their values.
    """

    def cast_field(name: str, sql_type: str) -> Column:
        return (
            F.col(name)
            if (name, sql_type) in raw_df.dtypes
            else strict_cast(F.col(name), sql_type)
        )

    casts = [
        cast_field(*field).alias(f"{field[0]}_typed") for field in feed.fields.items()
    ]
    # Downstream filters cannot be pushed through a generator, so they reuse these values instead of
    # each parsing the text again.
    return raw_df.select("*", F.inline(F.array(F.struct(*casts))))


def cast_fields(raw_df: DataFrame, feed: Feed = TURBINES) -> DataFrame:
    """Cast every field to its target type, keeping all rows and other columns."""
    columns = [
        typed_column(name).alias(name) if name in feed.fields else name
        for name in raw_df.columns
    ]
    return with_typed_columns(raw_df, feed).select(*columns)


def cleanse(raw_df: DataFrame, feed: Feed = TURBINES) -> DataFrame:
    """Cast the records and keep those with a valid value in every field."""
    return keep(cast_fields(raw_df, feed), feed.required)


def malformed_records(raw_df: DataFrame, feed: Feed = TURBINES) -> DataFrame:
    """Return the records that fail to cast, with their raw values and the failing fields listed."""
    return (
        with_typed_columns(raw_df, feed)
        .select(
            *feed.names,
            concat_matching_labels(failed_casts(feed)).alias(REASONS_COLUMN),
            *get_lineage_columns(raw_df),
        )
        .filter(F.col(REASONS_COLUMN) != "")
    )
