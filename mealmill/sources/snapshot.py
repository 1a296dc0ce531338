"""Read snapshots: directories of Parquet exports of the feeds, zones and warehouse."""

from pyspark.sql import DataFrame, SparkSession

from mealmill import schemas

TABLE_SCHEMAS = {
    "order_csv_lines": schemas.CSV_LINES,
    "order_messages": schemas.MESSAGES,
    "raw_orders": schemas.RAW_ORDERS,
    "landed_orders": schemas.LANDED_ORDERS,
    "curated_orders": schemas.CURATED_ORDERS,
    "warehouse_orders": schemas.WAREHOUSE_ORDERS,
    "erasure_requests": schemas.ERASURE_REQUESTS,
}


def table_path(snapshot_dir: str, table_name: str) -> str:
    """Return the path of a snapshot table, which may be a file or a directory."""
    return f"{snapshot_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, snapshot_dir: str, table_name: str) -> DataFrame:
    """Read a snapshot table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(snapshot_dir, table_name)
    )
