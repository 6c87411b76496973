"""Access to the tables of a single environment."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from tierhouse.session import apply_table_defaults, create_scratch_folder
from tierhouse.tables.spec import TableSpec
from tierhouse.tables.table import Table
from tierhouse.tables.version import ProgressMarkers

DEFAULT_PREFIX = "dev"


@dataclass(frozen=True)
class Warehouse:
    """The tables under `{root}/{prefix}_{layer}/{name}`. Environments share a root but are otherwise isolated."""

    spark: SparkSession
    root: str
    prefix: str = DEFAULT_PREFIX
    pending_marks: ProgressMarkers = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.prefix.isidentifier():
            raise ValueError(f"{self.prefix!r} is not a valid environment prefix")
        apply_table_defaults(self.spark)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory, which lasts for the application's lifetime."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def environment(self, prefix: str) -> Warehouse:
        """Return a warehouse with the same root and the given environment prefix."""
        return replace(self, prefix=prefix)

    def marking(self, **markers: str | int) -> Warehouse:
        """Return a warehouse whose tables commit `markers` with their writes; see `Table.marking`."""
        return replace(self, pending_marks={**self.pending_marks, **markers})

    def dataset(self, layer: str) -> str:
        return f"{self.prefix}_{layer}"

    def table(self, spec: TableSpec) -> Table:
        path = f"{self.root}/{self.dataset(spec.layer)}/{spec.name}"
        return Table(self.spark, path, spec, self.pending_marks)

    def find(self, layer: str, name: str) -> Table:
        """Look up a table by layer and name only, which is sufficient for reading it."""
        return self.table(TableSpec(layer, name))

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()
