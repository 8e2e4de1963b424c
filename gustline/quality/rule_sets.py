"""Report the rows dropped by the standard bounds and by range rule sets stored in a table."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gustline.feed import TURBINES, Feed, Rule
from gustline.operators.casting import cast_fields
from gustline.operators.joins import union
from gustline.operators.rules import all_rules_pass, any_rule_fails
from gustline.sources.folders import materialize, resolve_work_folder
from gustline.sources.store import RefreshedTable
from gustline.sources.tables import read_table

# Rules are configuration: each is compiled into a plan expression rather than joined as a row.
# To limit plan size, rule sets are applied in chunks of about this many rules.
RULES_PER_PORTION = 500

RuleSets = Mapping[str, Sequence[Rule]]


def load_rule_sets(rules: DataFrame, feed: Feed = TURBINES) -> RuleSets:
    """Load the rules grouped by `rule_set`, in `rule_id` order."""
    rule_sets: dict[str, list[Rule]] = {}
    for row in rules.orderBy("rule_id").toLocalIterator():
        rule = Rule(row.rule_name, _build_rule_condition(row, feed), row.field_name)
        rule_sets.setdefault(row.rule_set, []).append(rule)
    return rule_sets


def portions(rule_sets: RuleSets) -> Iterator[RuleSets]:
    """Yield one or more chunks of up to `RULES_PER_PORTION` rules, never splitting a rule set."""
    chunk: dict[str, Sequence[Rule]] = {}
    for name, rules in rule_sets.items():
        if chunk and sum(map(len, chunk.values())) + len(rules) > RULES_PER_PORTION:
            yield chunk
            chunk = {}
        chunk[name] = rules
    yield chunk


def _build_rule_condition(row: Row, feed: Feed) -> str:
    """Build a rule's SQL predicate, which is always false if its field is not a feed measure."""
    if row.field_name not in feed.measures:
        return "false"
    field = f"`{row.field_name}`"
    limits = [(">=", row.min_value), ("<=", row.max_value)]
    predicates = [
        f"{field} {op} double('{limit!r}')" for op, limit in limits if limit is not None
    ]
    return " AND ".join(predicates) or f"{field} IS NOT NULL"


def filter_by_rule_sets(readings: DataFrame, rule_sets: RuleSets) -> DataFrame:
    """Return each reading once for every `rule_set` that it passes."""
    passing_sets = [
        F.when(all_rules_pass(rules), F.lit(name)) for name, rules in rule_sets.items()
    ]
    rule_set_col = F.explode(F.array(*passing_sets).cast("array<string>")).alias(
        "rule_set"
    )
    return readings.select(rule_set_col, "*").filter("rule_set IS NOT NULL")


def count_dropped_by_file(readings: DataFrame, rule_sets: RuleSets) -> DataFrame:
    """Count the rows kept and dropped per rule set and file, and list the rules that failed."""

    def build_outcome(name: str, rules: Sequence[Rule]) -> Column:
        failed_rules = [
            F.when(F.bool_or(rule.broken), F.lit(rule.name)) for rule in rules
        ]
        return F.struct(
            F.lit(name).alias("rule_set"),
            F.count_if(all_rules_pass(rules)).alias("rows_kept"),
            F.concat_ws(",", *failed_rules).alias("broken_rules"),
        )

    outcomes = F.array(
        *(build_outcome(name, rules) for name, rules in rule_sets.items())
    ).cast("array<struct<rule_set: string, rows_kept: bigint, broken_rules: string>>")
    dropped_count = (F.col("rows_in") - F.col("rows_kept")).alias("rows_dropped")
    return (
        readings.groupBy("_source_file")
        .agg(F.count("*").alias("rows_in"), outcomes.alias("outcomes"))
        .select("_source_file", "rows_in", F.inline("outcomes"))
        .select(
            "rule_set",
            "_source_file",
            "rows_in",
            "rows_kept",
            dropped_count,
            "broken_rules",
        )
    )


def out_of_bounds(readings: DataFrame, feed: Feed = TURBINES) -> DataFrame:
    """Return the distinct readings that violate the feed's bounds.

    Bounds depend only on the selected fields, so this is equivalent to subtracting the valid rows
    from the input, but shuffles only the few rows that fail.
    """
    return readings.select(*feed.names).filter(any_rule_fails(feed.bounds)).distinct()


def rule_set_filter(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the raw readings that pass each set of `quality_rules`, and report drops per file."""
    chunks = list(
        portions(load_rule_sets(read_table(spark, data_dir, "quality_rules")))
    )
    readings = cast_fields(read_table(spark, data_dir, "raw_readings"))
    if len(chunks) > 1:
        readings = materialize(readings)
    valid_table = RefreshedTable(
        resolve_work_folder(spark, output) / "kept_by_rule_set"
    )
    valid_table.replace(union(filter_by_rule_sets(readings, chunk) for chunk in chunks))
    return union(count_dropped_by_file(readings, chunk) for chunk in chunks)


def dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct readings that violate the physical bounds."""
    return out_of_bounds(read_table(spark, data_dir, "typed_readings"))
