"""Parquet directories that are bucketed and sorted on write, so readers can skip the shuffle and sort.

Spark only gets bucketing metadata from its catalog. The bucket count is therefore encoded in the directory name and
a table is registered just long enough to write or open it, so any session can read it without a metastore.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Without this setting, Spark uses a table's bucketing but ignores its sort order.
BUCKET_ORDERING_CONF_KEY = "spark.sql.legacy.bucketedTableScan.outputOrdering"


def write_buckets(
    df: DataFrame,
    output_dir: str,
    num_buckets: int,
    bucket_columns: Sequence[str],
    sort_columns: Sequence[str],
) -> None:
    """Write `buckets=<n>` in a new directory, one file per bucket, sorted by `bucket_columns` then `sort_columns`."""
    table_name = f"wearline_{uuid.uuid4().hex}"
    writer = (
        df.repartition(num_buckets, *bucket_columns)
        .write.bucketBy(num_buckets, *bucket_columns)
        .sortBy(*bucket_columns, *sort_columns)
    )
    writer.saveAsTable(
        table_name, format="parquet", path=f"{output_dir}/buckets={num_buckets}"
    )
    # The table is external, so dropping it does not delete the data files.
    df.sparkSession.sql(f"DROP TABLE {table_name}")


def read_buckets(
    spark: SparkSession,
    bucketed_dir: str,
    schema: str,
    bucket_columns: Sequence[str],
    sort_columns: Sequence[str],
) -> DataFrame:
    """Read a `buckets=<n>` directory from `write_buckets`, exposing its bucketing and sort order to the planner."""
    table_name = f"wearline_{uuid.uuid4().hex}"
    num_buckets = int(bucketed_dir.rpartition("buckets=")[2])
    escaped_path = bucketed_dir.replace("\\", "\\\\").replace("'", "\\'")
    spark.conf.set(BUCKET_ORDERING_CONF_KEY, "true")
    spark.sql(
        f"CREATE TABLE {table_name} ({schema}) USING parquet CLUSTERED BY ({', '.join(bucket_columns)}) "
        f"SORTED BY ({', '.join([*bucket_columns, *sort_columns])}) INTO {num_buckets} BUCKETS LOCATION '{escaped_path}'"
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
