"""Shared filters and joins for the turbine registry, and validation of readings against it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.functions.stats import is_finite
from gustline.operators.joins import skew_safe_join
from gustline.operators.timeline import usable_readings_by_day
from gustline.sources.tables import read_tables

UNKNOWN = "unknown"


def has_rated_power() -> Column:
    """Check that rated power is positive and finite, so the load (power / rated) is defined."""
    return (F.col("rated_power") > 0) & is_finite("rated_power")


def filter_rated_turbines(turbines: DataFrame) -> DataFrame:
    return turbines.filter(has_rated_power())


def filter_grouped_turbines(turbines: DataFrame) -> DataFrame:
    """Return the turbines that belong to a group."""
    return turbines.filter(F.col("group_id").isNotNull())


def join_registry(
    df: DataFrame, turbines: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Join the given registry columns on `turbine_id`, dropping unmatched rows by default."""
    return skew_safe_join(
        df, turbines.select("turbine_id", *columns), ["turbine_id"], how
    )


def with_turbine_model(df: DataFrame, turbines: DataFrame, *columns: str) -> DataFrame:
    """Add the trimmed, lowercased `model` and any other `columns` from the registry."""
    normalized = turbines.withColumn(
        "model", F.nullif(F.lower(F.trim("model")), F.lit(""))
    )
    return join_registry(df, normalized, "model", *columns, how="left").fillna(
        {"model": UNKNOWN}
    )


def find_mismatches(readings: DataFrame, turbines: DataFrame) -> DataFrame:
    """Summarise the usable readings that conflict with the registry, per turbine and `issue`.

    A registered turbine with no usable readings is reported as 'silent'.
    """
    issue_conditions = {
        "unregistered": F.col("registered").isNull(),
        "before_commissioning": F.col("date") < F.col("commissioned_on"),
        "above_rated": F.col("power_output") > F.col("rated_power"),
    }

    def aggregate_issue(issue: str, timestamp: Column) -> Column:
        return F.struct(
            F.lit(issue).alias("issue"),
            F.count(timestamp).alias("reading_count"),
            F.min(timestamp).alias("first_at"),
            F.max(timestamp).alias("last_at"),
        )

    registry = turbines.withColumn("registered", F.lit(True))
    registry_columns = ["registered", "commissioned_on", "rated_power"]
    enriched = join_registry(
        usable_readings_by_day(readings), registry, *registry_columns, how="left"
    )
    findings = [
        aggregate_issue(issue, F.when(condition, F.col("timestamp")))
        for issue, condition in issue_conditions.items()
    ]
    turbine_findings = enriched.groupBy("turbine_id").agg(
        F.array(*findings).alias("findings")
    )

    null_timestamp = F.lit(None).cast("timestamp")
    silent_finding = F.struct(
        F.lit("silent").alias("issue"),
        F.lit(0).cast("long").alias("reading_count"),
        null_timestamp.alias("first_at"),
        null_timestamp.alias("last_at"),
    )
    return (
        turbine_findings.join(turbines.select("turbine_id"), "turbine_id", "full")
        .select("turbine_id", F.inline(F.coalesce("findings", F.array(silent_finding))))
        .filter("reading_count > 0 OR issue = 'silent'")
    )


def registry_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unregistered or silent turbines and readings before commissioning or above rating."""
    return find_mismatches(*read_tables(spark, data_dir, "typed_readings", "turbines"))
