"""Writers for job outputs: tables, prediction files and a text report, each in its own subdirectory."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinfold.session import run_concurrently
from kinfold.sources import files
from kinfold.sources.workspace import make_unique_path

log = logging.getLogger(__name__)

MAX_LOGGED_REPORT_LINES = 60

# A report section is either a DataFrame (one line per row) or a mapping of metrics (a single line).
ReportSection = DataFrame | Mapping[str, object]


class JobOutput:
    """Manages a job's output directory. A rerun overwrites only the subdirectories that the job writes."""

    def __init__(self, spark: SparkSession, job: str, output_dir: str | None = None):
        self.spark = spark
        self.folder = (
            output_dir.rstrip("/") if output_dir else make_unique_path(spark, job)
        )
        log.info("%s writes to %s", job, self.folder)

    def path(self, name: str) -> str:
        """Return the path of the output called ``name``."""
        return f"{self.folder}/{name}"

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as Parquet and read it back, so that downstream steps do not recompute it."""
        df.write.parquet(
            self.path(name), mode="overwrite", partitionBy=list(partition_by) or None
        )
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(*df.columns)
        )

    def write_csv(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write ``df`` as CSV with a header, escaping quotes by doubling them and preserving whitespace."""
        df.write.partitionBy(*partition_by).csv(
            self.path(name),
            mode="overwrite",
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )

    def write_figures(self, name: str, metrics: Mapping[str, object]) -> None:
        """Write ``metrics`` as a single-row table."""
        self.write_table(name, self._one_row(metrics))

    def publish(self, result: DataFrame, **sections: ReportSection) -> None:
        """Write the ``predictions`` CSV from the materialized ``result``, plus ``report`` if sections are given.

        If ``result`` has a ``rule`` column, predictions changed by a rule are also written to the ``changes`` CSV.
        """
        writes = [
            partial(
                self.write_csv,
                "predictions",
                result.select("passenger_id", "survived").dropna(),
            )
        ]
        if "rule" in result.columns:
            changed_df = result.where(F.col("rule") != "none").withColumnRenamed(
                "rule", "reason"
            )
            writes.append(partial(self.write_csv, "changes", changed_df))
        if sections:
            writes.append(partial(self.write_report, **sections))
        run_concurrently(self.spark, *writes)

    def write_report(self, **sections: ReportSection) -> None:
        """Write a UTF-8 report with one ``section: name=value, ...`` line per row.

        The report is written on the executors, so sections can be arbitrarily large. Reading the part files
        in file name order yields the sections in argument order, each sorted by its columns.
        """
        section_dfs = [
            self._report_lines(title, content) for title, content in sections.items()
        ]
        reduce(DataFrame.union, section_dfs).write.mode("overwrite").text(
            self.path("report")
        )
        if log.isEnabledFor(logging.INFO):
            log.info("The report begins:\n%s", "\n".join(self._report_head()))

    def mark_finished(self) -> None:
        """Write the ``_FINISHED`` marker to indicate that all job outputs are complete."""
        files.touch(self.spark, self.path("_FINISHED"))

    def is_finished(self) -> bool:
        """Return whether a previous run called :meth:`mark_finished`."""
        return files.exists(self.spark, self.path("_FINISHED"))

    def _one_row(self, metrics: Mapping[str, object]) -> DataFrame:
        columns = [F.lit(value).alias(name) for name, value in metrics.items()]
        return self.spark.range(0, 1, numPartitions=1).select(*columns)

    def _report_lines(self, title: str, content: ReportSection) -> DataFrame:
        df = (
            content.orderBy(*content.columns)
            if isinstance(content, DataFrame)
            else self._one_row(content)
        )
        template = (
            title.replace("_", " ")
            + ": "
            + ", ".join(f"{name}=%s" for name in df.columns)
        )
        return df.select(
            F.format_string(
                template, *[F.col(name).cast("string") for name in df.columns]
            )
        )

    def _report_head(self) -> list[str]:
        lines = self.spark.read.text(self.path("report")).select(
            "_metadata.file_name",
            "_metadata.file_block_start",
            F.monotonically_increasing_id(),
            "value",
        )
        return [
            line.value for line in lines.orderBy(1, 2, 3).take(MAX_LOGGED_REPORT_LINES)
        ]
