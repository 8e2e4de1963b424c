"""Telemetry feed definitions: schema, key and validation rules."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lineage of a stored record: the run that ingested it and its source file.
LINEAGE_COLUMNS = ("_ingested_at", "_source_file")
# Identifies one version of a landed file: its path and its delivery sequence number at that path.
DELIVERY_COLUMNS = ("_source_file", "_delivery")


def get_lineage_columns(df: DataFrame) -> list[str]:
    """Return the `LINEAGE_COLUMNS` and `DELIVERY_COLUMNS` that are present in `df`."""
    return [
        name
        for name in dict.fromkeys([*LINEAGE_COLUMNS, *DELIVERY_COLUMNS])
        if name in df.columns
    ]


@dataclass(frozen=True)
class Rule:
    """A named SQL validation condition. A row fails the rule when the condition is false or null.

    `name` identifies the rule in metrics; `reason` is the quarantine reason recorded for rows
    that fail it.
    """

    name: str
    condition: str
    reason: str

    @property
    def holds(self) -> Column:
        return F.expr(self.condition)

    @property
    def broken(self) -> Column:
        return ~F.coalesce(self.holds, F.lit(False))


@dataclass(frozen=True)
class Feed:
    """Feed configuration shared by type casting, validation, scoring and summaries.

    Attributes:
        fields: SQL type of each field, in CSV header order.
        entity: the field that identifies the reporting device.
        time: the event-time field; together with `entity` it forms the key.
        measure: the field that is scored for anomalies.
        bounds: rules that a typed reading must pass, in the order their reasons are listed.
        threshold: the number of standard deviations beyond which a reading is anomalous.
        bounds_first: enforce the bounds before scoring instead of after, so that impossible
            values cannot distort the baseline.
    """

    fields: Mapping[str, str]
    entity: str
    time: str
    measure: str
    bounds: tuple[Rule, ...] = ()
    threshold: float = 2.0
    bounds_first: bool = False

    def __post_init__(self) -> None:
        unknown_fields = {self.entity, self.time, self.measure} - set(self.fields)
        if unknown_fields:
            raise ValueError(f"not fields of the feed: {sorted(unknown_fields)}")

    @property
    def names(self) -> list[str]:
        return list(self.fields)

    @property
    def key(self) -> list[str]:
        return [self.entity, self.time]

    @property
    def measures(self) -> list[str]:
        """All non-key fields."""
        return [name for name in self.fields if name not in self.key]

    @property
    def required(self) -> tuple[Rule, ...]:
        """One not-null rule per field."""
        return tuple(
            Rule(f"valid_{name}", f"`{name}` IS NOT NULL", name) for name in self.fields
        )

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> Feed:
        values = json.loads(text)
        return cls(
            **values | {"bounds": tuple(Rule(**rule) for rule in values["bounds"])}
        )

    def with_bound(self, name: str, condition: str) -> Feed:
        """Return a copy of the feed with the condition of the bound `name` replaced."""
        if name not in {rule.name for rule in self.bounds}:
            raise ValueError(f"the feed has no bound called {name!r}")
        bounds = tuple(
            replace(rule, condition=condition) if rule.name == name else rule
            for rule in self.bounds
        )
        return replace(self, bounds=bounds)


# The wind-turbine feed: its file schema and the physical limits of its sensors.
TURBINES = Feed(
    fields={
        "timestamp": "timestamp",
        "turbine_id": "int",
        "wind_speed": "double",
        "wind_direction": "int",
        "power_output": "double",
    },
    entity="turbine_id",
    time="timestamp",
    measure="power_output",
    bounds=(
        Rule(
            "valid_wind_direction", "wind_direction BETWEEN 0 AND 360", "wind_direction"
        ),
        Rule("valid_wind_speed", "wind_speed >= 0", "wind_speed"),
        Rule("valid_power_output", "power_output >= 0", "power_output"),
    ),
)
