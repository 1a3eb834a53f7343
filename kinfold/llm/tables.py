"""Corpus table loading and the holdout split that excludes 25% of documents from training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
PARQUET_BATCH_SIZE_KEY = "spark.sql.parquet.columnarReaderBatchSize"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` with its stored schema."""
    configure_batch_sizes(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def configure_batch_sizes(spark: SparkSession) -> None:
    """Limit Parquet reader batches to 256 rows and Arrow batches to 2 MB, unless already set on the session.

    Tasks process batches of roughly this size anyway. Spark's default 64 MB Arrow batch would be held off-heap in
    several copies, and its default of 4,096 rows would make every text scan allocate a buffer of tens of megabytes.
    """
    for key, limit in ((ARROW_BATCH_BYTES_KEY, "2m"), (PARQUET_BATCH_SIZE_KEY, "256")):
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, limit)


def is_held_out() -> Column:
    """Return whether a document is in the holdout set. Documents with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
