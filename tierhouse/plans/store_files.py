"""Load raw CSV text from retail stores, which is far more often malformed than the daily files."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.operators.joins import not_matching
from tierhouse.plans.bronze import business_columns
from tierhouse.plans.model import SNAPSHOT_DATE, SOURCE, Entity
from tierhouse.session import materialize
from tierhouse.sources.csv_text import first_bad_lines, parse_lines
from tierhouse.sources.feeds import FEEDS, LOAD_DATE
from tierhouse.tables import Table, TableSpec, Warehouse

LINEAGE_COLUMNS = {SOURCE: "string", "line_no": "bigint", SNAPSHOT_DATE: "date"}
REJECT_COLUMNS = {**LINEAGE_COLUMNS, "line_text": "string", "reject_reason": "string"}


@dataclass(frozen=True)
class StoreFiles:
    """The bronze tables for one entity's store files. Every row records its source file and line number."""

    warehouse: Warehouse
    entity: Entity

    @property
    def accepted(self) -> Table:
        name = f"store_{self.entity.feed}"
        columns = self.entity.columns | LINEAGE_COLUMNS
        return self.warehouse.table(
            replace(self.entity.bronze, name=name, columns=columns)
        )

    @property
    def quarantine(self) -> Table:
        name = f"store_{self.entity.feed}_quarantine"
        return self.warehouse.table(
            TableSpec("bronze", name, REJECT_COLUMNS, partition_by=SNAPSHOT_DATE)
        )

    @property
    def rejected_files(self) -> Table:
        return self.warehouse.find("bronze", f"store_{self.entity.feed}_rejected_files")

    def split(self, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Parse the entity's lines and split them into rows for the `accepted` and `quarantine` tables."""
        parsed = self._parse(lines)
        rejected = parsed.filter("reject_reason IS NOT NULL").select(
            *_lineage_columns(), "line_text", "reject_reason"
        )
        return self._as_rows(parsed.filter("reject_reason IS NULL")), rejected

    def load_good_lines(self, lines: DataFrame) -> None:
        """Append valid lines, and quarantine malformed ones with their raw text and reject reason."""
        accepted, rejected = self.split(lines)
        self.quarantine.append(rejected)
        self.accepted.append(accepted)

    def load_whole_files(self, lines: DataFrame) -> None:
        """Append only fully valid files, and record the first malformed line of each rejected file."""
        parsed = self._parse(lines)
        bad_files = first_bad_lines(parsed)
        self.rejected_files.append(bad_files)
        self.accepted.append(
            self._as_rows(not_matching(parsed, bad_files, ["file_name"]))
        )

    def _parse(self, lines: DataFrame) -> DataFrame:
        """Parse and materialize the lines once for both outputs, keeping raw text only for rejected lines."""
        feed = self.entity.feed
        parsed = parse_lines(lines.filter(F.col("entity") == feed), FEEDS[feed])
        text_if_rejected = F.when(
            F.col("reject_reason").isNotNull(), F.col("line_text")
        )
        return materialize(parsed.withColumn("line_text", text_if_rejected))

    def _as_rows(self, parsed: DataFrame) -> DataFrame:
        return parsed.select(*business_columns(self.entity), *_lineage_columns())


def _lineage_columns() -> list[Column]:
    return [
        F.col("file_name").alias(SOURCE),
        F.col("line_no"),
        F.col(LOAD_DATE).alias(SNAPSHOT_DATE),
    ]
