"""Batch and streaming readers for the experiment's Parquet tables.

A data directory stores each table as ``NAME.parquet``, either a single file or a directory of files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from meadowgrid.folders import Folder
from meadowgrid.operators.landings import usable_landings
from meadowgrid.settings import DEFAULTS, Settings
from meadowgrid.sources.schemas import TABLE_SCHEMAS

_BATCH_BYTES_SETTING = "spark.meadowgrid.batchBytes"
_BATCH_BYTES_PER_CORE = 256 * 2**20
# A slight underestimate of the size of one landing or message in Parquet.
_BYTES_PER_ROW = 12


def get_table_folder(spark: SparkSession, data_dir: str, name: str) -> Folder:
    """Return the path of a table in the data directory."""
    return Folder(spark, data_dir) / f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_folder(spark, data_dir, name).path
    )


def read_landings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read the valid landings from the receiver's log, each with its grid square."""
    return usable_landings(read_table(spark, data_dir, "landings"), settings)


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum bytes per micro-batch: the configured value, or a default based on cluster size."""
    configured = spark.conf.get(_BATCH_BYTES_SETTING, None)
    return (
        int(configured)
        if configured
        else _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )


def get_max_batch_rows(spark: SparkSession) -> int:
    """Return the ``get_max_batch_bytes`` limit as an estimated row count, for input measured in rows."""
    return max(get_max_batch_bytes(spark) // _BYTES_PER_ROW, 1)


def create_file_stream_reader(
    spark: SparkSession, max_bytes: int | None = None
) -> DataStreamReader:
    """Create a recursive file stream reader. Without ``max_bytes``, each micro-batch reads all new files."""
    # By default Spark skips a new file whose modification time is more than a week older than the latest file's.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader if max_bytes is None else reader.option("maxBytesPerTrigger", max_bytes)
    )


def stream_files(
    source: Folder, schema: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream a single Parquet file, or all Parquet files under a directory."""
    reader = create_file_stream_reader(source.spark, max_bytes).schema(schema)
    if not source.is_file():
        return reader.parquet(source.path)
    # The file stream source rejects a single file path, but accepts a glob that matches only that file.
    parent, sep, file_name = source.path.rpartition("/")
    return reader.parquet(f"{parent}{sep}{{{file_name}}}")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table in micro-batches of bounded size, for jobs that don't depend on row order."""
    return stream_files(
        get_table_folder(spark, data_dir, name),
        TABLE_SCHEMAS[name],
        get_max_batch_bytes(spark),
    )
