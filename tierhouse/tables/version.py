"""Snapshot metadata stored in a table's version file."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql.types import StructType

# The placeholder Spark uses for null in partition directory names.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

Partitions = Collection[date | None]
ProgressMarkers = Mapping[str, str | int]
# Maps each write directory to its active partition dates.
WriteDirs = dict[str, list[str]]


@dataclass(frozen=True)
class TableVersion:
    """A table's schema, directories and progress markers as of one commit. Version 0 means the table doesn't exist."""

    number: int = 0
    schema: StructType = field(default_factory=StructType)
    partition_by: str | None = None
    writes: WriteDirs = field(default_factory=dict)
    marks: ProgressMarkers = field(default_factory=dict)
    # Size in bytes of each write directory.
    sizes: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def from_json(cls, text: str) -> TableVersion:
        values = json.loads(text)
        return cls(**values | {"schema": StructType.fromJson(values["schema"])})

    def to_json(self) -> str:
        return json.dumps(
            vars(self) | {"schema": self.schema.jsonValue()}, separators=(",", ":")
        )

    def partitions(self) -> set[date | None]:
        return {
            _parse_partition_date(day) for days in self.writes.values() for day in days
        }

    def writes_outside(self, partitions: Partitions) -> WriteDirs:
        return self._writes_where(lambda day: day not in partitions)

    def folders(self, partitions: Partitions | None) -> list[str]:
        """Return the directories for `partitions` (all if None), relative to the table path."""
        write_dirs = self._writes_where(
            lambda day: partitions is None or day in partitions
        )
        if self.partition_by is None:
            return list(write_dirs)
        return [
            f"{write_dir}/{self.partition_by}={day}"
            for write_dir, days in write_dirs.items()
            for day in days
        ]

    def _writes_where(self, predicate: Callable[[date | None], bool]) -> WriteDirs:
        filtered = {
            write_dir: [d for d in days if predicate(_parse_partition_date(d))]
            for write_dir, days in self.writes.items()
        }
        return {write_dir: days for write_dir, days in filtered.items() if days}


def _parse_partition_date(partition_value: str) -> date | None:
    return (
        None
        if partition_value == NULL_PARTITION_VALUE
        else date.fromisoformat(partition_value)
    )
