"""Read a job's Parquet input tables by name and manage its output directory."""

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tablewright.functions.columns import columns
from tablewright.runtime import run_concurrently, new_scratch_path
from tablewright.sources import filesystem

log = logging.getLogger(__name__)

OWNER_MARKER = "_TABLEWRIGHT"
OUTCOME_COLUMN = "outcome"
ACCEPTED = "accepted"
QUARANTINED = "quarantined"


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet``, with an optional explicit schema."""
    return spark.read.load(table_path(data_dir, name), "parquet", schema)


def table_path(data_dir: str, name: str) -> str:
    return filesystem.join(data_dir, f"{name}.parquet")


class ValidationResult(NamedTuple):
    """The rows that passed validation and the rows that were quarantined."""

    accepted: DataFrame
    quarantined: DataFrame

    def all_rows(self) -> DataFrame:
        return self.accepted.unionByName(self.quarantined, allowMissingColumns=True)


def with_outcome(df: DataFrame, is_accepted: Column) -> DataFrame:
    """Add the partition column that marks each row as accepted or quarantined."""
    return df.withColumn(
        OUTCOME_COLUMN, when(is_accepted, ACCEPTED).otherwise(QUARANTINED)
    )


def split_by_outcome(df: DataFrame) -> ValidationResult:
    return ValidationResult(
        *(
            df.filter(col(OUTCOME_COLUMN) == outcome).drop(OUTCOME_COLUMN)
            for outcome in (ACCEPTED, QUARANTINED)
        )
    )


@dataclass(frozen=True)
class OutputFolder:
    """A job's output directory. A rerun overwrites only the job's own tables."""

    root: str

    @classmethod
    def claim(cls, spark: SparkSession, root: str) -> "OutputFolder":
        """Claim a directory that is new, empty, or already marked as job output.

        Any other directory is rejected because it may contain unrelated data.
        """
        marker_path = filesystem.join(root, OWNER_MARKER)
        if not filesystem.exists(spark, marker_path):
            if filesystem.list_dir(spark, root):
                raise FileExistsError(
                    f"{root} is not empty and is not the output of an earlier run."
                )
            filesystem.touch(spark, marker_path)
        return cls(str(root))

    @classmethod
    def claim_new(cls, spark: SparkSession, root: str) -> "OutputFolder":
        """Claim a directory with no existing data, for jobs that must not overwrite a previous run's output."""
        if set(filesystem.list_dir(spark, root)) - {OWNER_MARKER}:
            raise FileExistsError(f"{root} is not empty.")
        return cls.claim(spark, root)

    @classmethod
    def for_job(
        cls, spark: SparkSession, name: str, root: str | None
    ) -> "OutputFolder":
        """Claim ``root``, defaulting to a new directory on shared scratch storage."""
        return cls.claim(spark, root or new_scratch_path(spark, name))

    def path(self, *names: str) -> str:
        return filesystem.join(self.root, *names)

    def new_path(self, name: str) -> str:
        """Return a unique path under ``name``."""
        return self.path(name, uuid.uuid4().hex)

    def store(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(self.path(name))
        log.info("Wrote %s", self.path(name))

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table and read it back, so that downstream steps do not recompute it."""
        self.store(name, df, partition_by)
        return (
            df.sparkSession.read.schema(df.schema)
            .parquet(self.path(name))
            .select(columns(df.columns))
        )

    def write_once(
        self, spark: SparkSession, name: str, compute: Callable[[], DataFrame]
    ) -> DataFrame:
        """Return the stored table, computing and writing it only if no previous run committed it."""
        if filesystem.exists(spark, self.path(name, "_SUCCESS")):
            return spark.read.parquet(self.path(name))
        return self.write(name, compute())

    def write_screened(
        self,
        name: str,
        df: DataFrame,
        is_accepted: Column,
        partition_by: Sequence[str] = (),
    ) -> ValidationResult:
        """Store good rows under ``outcome=accepted`` and the rest under ``outcome=quarantined``.

        Both come out of one pass over the input, and each side can be read as a table of its own.
        """
        return split_by_outcome(
            self.write(
                name, with_outcome(df, is_accepted), [OUTCOME_COLUMN, *partition_by]
            )
        )

    def write_reports(self, reports: Mapping[str, DataFrame]) -> None:
        """Compute small summary tables concurrently and write each to ``reports/<name>``."""
        if reports:
            spark = next(iter(reports.values())).sparkSession
            run_concurrently(
                spark,
                *(
                    partial(self.store, f"reports/{name}", df)
                    for name, df in reports.items()
                ),
            )

    def read_reports(self, spark: SparkSession) -> dict[str, DataFrame]:
        names = filesystem.list_dir(spark, self.path("reports"))
        return {name: spark.read.parquet(self.path("reports", name)) for name in names}
