"""Ingestion jobs for the raw CSV files sent by stores."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.operators.normalize import stack, union_with_schema
from tierhouse.plans.added_feeds import read_tasks
from tierhouse.plans.daily_run import DailyRun
from tierhouse.plans.model import LINES, ORDERS, PRODUCTS, SNAPSHOT_DATE, SOURCE
from tierhouse.plans.store_files import StoreFiles
from tierhouse.session import run_concurrently
from tierhouse.sources.archive import Source, open_archive
from tierhouse.sources.csv_files import LandingZone
from tierhouse.sources.csv_text import infer_columns, parse_lines
from tierhouse.sources.feeds import FEEDS
from tierhouse.tables import Warehouse

PRICE_COLUMNS = {
    SOURCE: "string",
    SNAPSHOT_DATE: "date",
    "outcome": "string",
    "id_produto": "string",
    "vlr_unitario": "double",
}


def csv_scan(spark: SparkSession, source: Source) -> DataFrame:
    """Load the stores' order files, quarantining malformed lines, and return each line's values or reject reason."""
    files = StoreFiles(Warehouse.temporary(spark), ORDERS)
    files.load_good_lines(open_archive(spark, source).rows("csv_lines"))
    return stack([files.accepted.read(), files.quarantine.read()]).select(
        F.col(SOURCE).alias("file_name"),
        "line_no",
        "id",
        "data_pedido_dt",
        "sgl_uf_entrega",
        "vlr_total",
        "reject_reason",
    )


def csv_strict_load(spark: SparkSession, source: Source) -> DataFrame:
    """Load the stores' product files, accepting or rejecting each file as a whole.

    A single malformed line rejects its file, because a partial catalogue is worse than a missing one. Rejected
    files are recorded in a separate table.
    """
    files = StoreFiles(Warehouse.temporary(spark), PRODUCTS)
    files.load_whole_files(open_archive(spark, source).rows("csv_lines"))
    return files.accepted.read().select(
        SOURCE, "line_no", *PRODUCTS.columns, SNAPSHOT_DATE
    )


def csv_feed_onboarding(spark: SparkSession, source: Source) -> DataFrame:
    """Load prices from all store files as a new feed, defined only by a task config entry and a SQL file.

    Returns one row per line of each loaded file. A rejected file yields one row with null values and the reject
    reason in `outcome`. A file's delivery date is the latest load date of its lines.
    """
    landing_zone = LandingZone.temporary(spark)
    warehouse = Warehouse.temporary(spark)
    with resources.as_file(resources.files(__package__)) as package_dir:
        (feed,) = read_tasks(package_dir / "added_feeds.toml", landing_zone)
        days = landing_zone.land_text(
            feed.name, open_archive(spark, source).rows("csv_lines")
        )
        runs = [
            DailyRun(warehouse, day, entities=(), added_feeds=[feed]) for day in days
        ]
        run_concurrently(
            spark, lambda run: run.bronze_layer(landing_zone.delivery), runs
        )
    if not days:
        return union_with_schema(spark, PRICE_COLUMNS, [])
    loaded_df = warehouse.read(feed.table).withColumn("outcome", F.lit("loaded"))
    return union_with_schema(
        spark,
        PRICE_COLUMNS,
        [loaded_df, warehouse.read(feed.file_report).filter("outcome != 'loaded'")],
    )


def store_file_health(spark: SparkSession, source: Source) -> DataFrame:
    """Report the data line count, reject counts by reason and first bad line per store file, including empty files."""
    feeds = [entity.feed for entity in (ORDERS, LINES, PRODUCTS)]
    lines = (
        open_archive(spark, source)
        .rows("csv_lines")
        .filter(F.col("entity").isin(feeds))
    )
    parsed_dfs = [
        parse_lines(lines.filter(F.col("entity") == feed), FEEDS[feed]).drop(
            *FEEDS[feed]
        )
        for feed in feeds
    ]
    reject_reason = F.col("reject_reason")
    return (
        stack([*parsed_dfs, lines.filter("line_no = 1")])
        .groupBy("file_name", "entity")
        .agg(
            F.count_if(F.col("line_no") > 1).alias("lines"),
            F.count_if(reject_reason == "shape").alias("misshapen_lines"),
            F.count_if(reject_reason == "type").alias("mistyped_lines"),
            F.min(F.when(reject_reason.isNotNull(), F.col("line_no"))).alias(
                "first_bad_line"
            ),
        )
    )


def csv_infer_schema(spark: SparkSession, source: Source) -> DataFrame:
    """Infer each store file's schema, taking column names from the header and types from all values."""
    return infer_columns(open_archive(spark, source).rows("csv_lines"))
