"""Streaming file source for bronze pages."""

from pyspark.sql import DataFrame, SparkSession

from feedwarden.sources.schemas import BRONZE_TABLES, to_schema_ddl

# By default, Spark silently skips an arriving file whose modification time is over a week older than the latest file's.
_MAX_FILE_AGE = "36500d"


def read_page_stream(
    spark: SparkSession, path: str, table: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Stream Parquet files from a directory using a bronze table's declared schema."""
    reader = spark.readStream.schema(to_schema_ddl(BRONZE_TABLES[table]))
    return reader.options(
        maxFilesPerTrigger=max_files_per_trigger, maxFileAge=_MAX_FILE_AGE
    ).parquet(path)
