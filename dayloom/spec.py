"""Definitions shared by all operators: standard column names, column mappings and daily measures."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Literal

PERSON = "person_id"
TIME = "event_time"
DATE = "obs_date"
VARIABLE = "var_name"
READING = "reading"
SPLIT = "split_name"

DAY_KEY = (PERSON, DATE)
RECORD_KEY = (PERSON, TIME, VARIABLE)
RECORD_COLUMNS = ("record_id", *RECORD_KEY, READING)


@dataclass(frozen=True)
class LogColumnMapping:
    """Names of a log's entity, timestamp, variable and value columns."""

    entity: str = PERSON
    time: str = TIME
    variable: str = VARIABLE
    value: str = READING


@dataclass(frozen=True)
class Measure:
    """Definition of an aggregated column in the daily table.

    Attributes:
        name: The column name.
        variables: The log variables whose readings are aggregated.
        rule: The aggregation applied to each day's readings.
        cap: Optional upper bound for the daily value.
        composite: The composite feature that the measure contributes to, if any.
    """

    name: str
    variables: tuple[str, ...]
    rule: Literal["mean", "sum"]
    cap: float | None = None
    composite: str | None = None

    def __post_init__(self) -> None:
        if self.rule not in ("mean", "sum"):
            raise ValueError(
                f"measure {self.name}: the rule must be 'mean' or 'sum', not {self.rule!r}"
            )


def get_caps(measures: Iterable[Measure]) -> dict[str, float]:
    """Map each capped measure's name to its cap."""
    return {
        measure.name: float(measure.cap)
        for measure in measures
        if measure.cap is not None
    }
