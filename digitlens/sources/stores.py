"""Tables that are fully overwritten on each run, in any format that Spark can write."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from digitlens.sources.folders import Folder

log = logging.getLogger(__name__)

# CSV with a header. Commas, quotes, line breaks and surrounding whitespace survive a round trip.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Read options for CSV without multiline fields, so that Spark can split a large file across tasks.
SINGLE_LINE_CSV_OPTIONS = {"multiLine": "false"}

# Partition column that identifies a row's table when several tables are written in one pass.
TABLE_COLUMN = "table"

_SPARK_OUTPUT_PREFIXES = ("part-", "_", ".part-", "._", f"{TABLE_COLUMN}=")


class WriteFailed(RuntimeError):
    """A table could not be written, or failed read-back verification."""


@dataclass(frozen=True)
class Store:
    """A table's storage location, format and options.

    ``json`` stores one document per row. Connectors configured through ``options``, such as
    document database connectors, take no ``path``.
    """

    path: str | None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def _all_options(self) -> dict[str, str]:
        return {**(CSV_DIALECT if self.format == "csv" else {}), **self.options}

    def read(
        self, spark: SparkSession, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the table. Without a schema, CSV columns are strings named by the header."""
        options = self._all_options()
        if self.format == "csv" and schema is not None:
            # Keep quoted empty strings, which are null by default. Unquoted empty fields stay null.
            options.setdefault("nullValue", "\0")
        return spark.read.load(self.path, self.format, schema, **options)

    def replace(self, df: DataFrame, partition_by: str | None = None) -> int:
        """Overwrite the table with ``df``, then log and return the row count.

        Rows are counted during the write. Failures are logged and raised as ``WriteFailed``.
        Spark overwrites in place, so a failed write may also lose the previous table.
        """
        observation = Observation()
        try:
            self._refuse_foreign_files(df.sparkSession)
            observed_df = df.observe(observation, expr("count(*) AS row_count"))
            writer = observed_df.write.option("partitionOverwriteMode", "static")
            writer.save(
                self.path, self.format, "overwrite", partition_by, **self._all_options()
            )
        except (PySparkException, Py4JJavaError, FileExistsError) as error:
            cause = (
                error.java_exception.toString()
                if isinstance(error, Py4JJavaError)
                else error
            )
            log.error("could not write %s: %s", self, cause)
            raise WriteFailed(f"could not write {self}: {cause}") from error
        row_count = observation.get["row_count"]
        log.info("wrote %d rows to %s", row_count, self)
        return row_count

    def publish(self, df: DataFrame, verify: bool = False) -> DataFrame:
        """Overwrite the table and read it back, checking the row count if ``verify`` is set."""
        written_count = self.replace(df)
        stored_df = self.read(df.sparkSession, df.schema)
        if verify and (read_count := stored_df.count()) != written_count:
            raise WriteFailed(
                f"wrote {written_count} rows to {self} but read {read_count} back"
            )
        return stored_df

    def publish_tables(self, df: DataFrame) -> DataFrame:
        """Overwrite several tables in one pass, partitioned by ``TABLE_COLUMN``.

        Return them read back as one DataFrame. Filtering on that column prunes the other tables.
        """
        self.replace(df, partition_by=TABLE_COLUMN)
        return self.read(df.sparkSession, df.schema)

    def _refuse_foreign_files(self, spark: SparkSession) -> None:
        """Raise if the path contains non-Spark files, so a typo can only overwrite prior output."""
        for name in Folder(spark, self.path).names() if self.path else ():
            if not name.startswith(_SPARK_OUTPUT_PREFIXES):
                raise FileExistsError(
                    f"{name} is in the way and is no part of a stored table"
                )
