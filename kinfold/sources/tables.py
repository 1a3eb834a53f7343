"""Readers for the input tables. A table is ``<name>.parquet`` or ``<name>.csv``, either a file or a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.functions.traits import derived_feature_columns, is_test
from kinfold.sources import files, schemas


def _read_file(spark: SparkSession, path: str, schema: str) -> DataFrame:
    reader = spark.read.schema(schema)
    if path.rstrip("/").endswith(".parquet"):
        return reader.parquet(path)
    # CSV columns are matched by position, so the header names do not have to match the schema.
    return reader.csv(path, header=True, escape='"', mode="FAILFAST")


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of a table, or raise ``FileNotFoundError`` if it does not exist."""
    for suffix in ("parquet", "csv"):
        path = f"{data_dir}/{name}.{suffix}"
        if files.exists(spark, path):
            return path
    raise FileNotFoundError(
        f"Table {name} is missing: {data_dir} has no {name}.parquet or {name}.csv."
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return _read_file(
        spark, resolve_table_path(spark, data_dir, name), schemas.TABLE_SCHEMAS[name]
    )


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet input table as a streaming file source."""
    resolve_table_path(spark, data_dir, name)
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a plain path to be a directory, whereas a glob can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def prepare_passengers(raw_df: DataFrame) -> DataFrame:
    """Replace NaN with null in raw passenger records and add the derived feature columns."""
    null_double = F.lit(None).cast("double")
    cleaned_columns = {name: F.nanvl(name, null_double) for name in ("age", "fare")}
    return raw_df.withColumns(cleaned_columns | derived_feature_columns())


def read_passenger_files(
    spark: SparkSession, train_path: str, test_path: str
) -> DataFrame:
    """Union the train and test files, add ``split`` and the derived features, and replace NaN with null."""
    train_df = _read_file(spark, train_path, schemas.TABLE_SCHEMAS["train_passengers"])
    test_df = _read_file(spark, test_path, schemas.TABLE_SCHEMAS["test_passengers"])
    return prepare_passengers(
        train_df.withColumn("split", F.lit("train")).unionByName(
            test_df.withColumn("split", F.lit("test")), allowMissingColumns=True
        )
    )


def read_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the train and test passengers from ``data_dir``; see :func:`read_passenger_files`."""
    return read_passenger_files(
        spark,
        resolve_table_path(spark, data_dir, "train_passengers"),
        resolve_table_path(spark, data_dir, "test_passengers"),
    )


def read_train_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled passengers alone, shaped as by :func:`read_passengers`."""
    return prepare_passengers(
        read_table(spark, data_dir, "train_passengers").withColumn(
            "split", F.lit("train")
        )
    )


def read_test_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unlabelled passengers alone, shaped as by :func:`read_passengers`."""
    test_columns = {"split": F.lit("test"), "survived": F.lit(None).cast("int")}
    return prepare_passengers(
        read_table(spark, data_dir, "test_passengers").withColumns(test_columns)
    )


def read_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each passenger's holdout ``folds`` from the stored out-of-fold scores."""
    return read_table(spark, data_dir, "oof_scores").select("passenger_id", "folds")


def read_passengers_with_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the train passengers that have stored ``folds``."""
    return read_train_passengers(spark, data_dir).join(
        read_folds(spark, data_dir), "passenger_id"
    )


def with_stored_folds(passengers_df: DataFrame, data_dir: str) -> DataFrame:
    """Add the stored ``folds``, dropping train passengers that have none and keeping all test passengers."""
    joined_df = passengers_df.join(
        read_folds(passengers_df.sparkSession, data_dir), "passenger_id", "left"
    )
    return joined_df.where(is_test() | F.col("folds").isNotNull())


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``passenger_id`` and ``survived`` for the train passengers."""
    return read_table(spark, data_dir, "train_passengers").select(
        "passenger_id", "survived"
    )


def read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the out-of-fold scores, inner-joined to the train labels."""
    return read_table(spark, data_dir, "oof_scores").join(
        read_labels(spark, data_dir), "passenger_id"
    )


def read_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all previous submissions and drop duplicate rows."""
    return read_table(spark, data_dir, "submissions").distinct()


def read_raw_submission(
    spark: SparkSession, data_dir: str, submission: str
) -> DataFrame:
    """Read ``passenger_id`` and ``survived`` for one submission, without deduplicating.

    ``submission`` is a name in the ``submissions`` table or, if it contains a slash, the path of a prediction file.
    """
    if "/" in submission:
        return _read_file(spark, submission, schemas.PREDICTIONS_SCHEMA)
    return (
        read_table(spark, data_dir, "submissions")
        .where(F.col("submission") == submission)
        .drop("submission")
    )


def read_submission(spark: SparkSession, data_dir: str, submission: str) -> DataFrame:
    """Read a submission with :func:`read_raw_submission` and deduplicate it by ``passenger_id``."""
    raw_df = read_raw_submission(spark, data_dir, submission)
    # Grouping by id alone leaves the result partitioned by the join key for downstream joins.
    return raw_df.groupBy("passenger_id").agg(F.max("survived").alias("survived"))


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read the distinct rows of a prediction or ground-truth file: Parquet by extension, else CSV with a header."""
    return _read_file(spark, path, schemas.PREDICTIONS_SCHEMA).distinct()
