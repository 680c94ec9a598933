"""Streaming jobs for ingestion, cleaning and forward filling."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    pmod,
    posexplode,
    struct,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tablewright.functions.columns import quoted_col, columns, data_columns
from tablewright.functions.delimited import Dialect
from tablewright.operators.cleaning import blank_non_finite
from tablewright.operators.lookups import join_lookup
from tablewright.operators.ordering import RangeWindow
from tablewright.runtime import checkpoint
from tablewright.sources import filesystem
from tablewright.sources.delimited import parse_records, apply_schema
from tablewright.sources.keyed_table import KeyedTable
from tablewright.sources.tables import ValidationResult, split_by_outcome, with_outcome
from tablewright.streaming.job import StreamJob

MAX_TIMESTAMP = "9999-12-31 23:59:59.999999"


class CleanRows(StreamJob):
    """Applies a row-wise ``transform`` (see ``operators.cleaning``) and appends to the ``clean`` table."""

    def __init__(
        self,
        stream: DataFrame,
        output: str,
        transform: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(stream, output)
        self.cleaned = transform(stream)

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"clean": self.append_to("clean", self.cleaned)}

    def result(self) -> DataFrame:
        return self.read("clean", self.cleaned.schema)


class IngestFiles(StreamJob):
    """Ingests incoming files (``file_path``, ``payload``) into ``records``, with per-file counts in ``ledger``.

    Writes are idempotent: each batch has its own partition in both tables and overwrites it on retry.
    """

    def __init__(
        self,
        stream: DataFrame,
        output: str,
        schema: StructType,
        dialect: Dialect = Dialect(),
    ):
        super().__init__(stream, output)
        self.files = stream
        self.schema = schema
        self.dialect = dialect

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"records": self.files.writeStream.foreachBatch(self._load)}

    def result(self) -> DataFrame:
        """Return the ledger: each file's metadata columns plus ``n_loaded`` and ``n_rejected``."""
        schema = (
            self.files.drop("payload")
            .schema.add("n_loaded", "long")
            .add("n_rejected", "long")
        )
        return self.read("ledger", schema).drop("batch")

    def records(self) -> ValidationResult:
        """Return the valid typed records and the quarantined records."""
        schema = with_outcome(self._typed(self.files), lit(True)).schema
        return split_by_outcome(self.read("records", schema).drop("batch"))

    def _typed(self, files_df: DataFrame) -> DataFrame:
        return apply_schema(parse_records(files_df, dialect=self.dialect), self.schema)

    def _load(self, files_df: DataFrame, batch_id: int) -> None:
        is_valid = col("reject_reason").isNull()
        records = self.out.write_screened(
            f"records/batch={batch_id}", self._typed(files_df), is_valid
        )
        counts_df = (
            records.all_rows()
            .filter(col("record_no").isNotNull())
            .groupBy("file_path")
            .agg(
                count_if(is_valid).alias("n_loaded"),
                count("reject_reason").alias("n_rejected"),
            )
        )
        ledger_df = (
            files_df.drop("payload")
            .join(counts_df, "file_path", "left")
            .fillna(0, ["n_loaded", "n_rejected"])
        )
        self.out.store(f"ledger/batch={batch_id}", ledger_df)


class FillForward(StreamJob):
    """Maintains the ``filled`` table, forward-filling missing values with the last finite value of their series.

    Readings are ordered by ``time_col``, then ``key``, not by arrival, so a late reading updates the fills
    after it. Each stored row holds the timestamp of the next reading in its series. The table is partitioned
    by the period of that timestamp (``days_per_part`` days long) and by a hash of the series into
    ``n_buckets`` buckets. A batch scans each bucket only from its earliest reading in that bucket onward, so
    late data does not force a scan of older partitions in other buckets. It recomputes the fills from just
    before its readings and writes only the rows that changed. The bucket count is fixed at table creation.
    """

    def __init__(
        self,
        stream: DataFrame,
        output: str,
        key: str,
        series_col: str,
        time_col: str,
        measures: Sequence[str],
        days_per_part: int = 7,
        n_buckets: int = 1,
    ):
        super().__init__(stream, output)
        self.key = key
        self.series = series_col
        self.time = time_col
        self.measures = list(measures)
        self.readings = blank_non_finite(stream).select(
            *columns([key, series_col, time_col, *measures]),
            array(*(measure.isNotNull() for measure in columns(measures))).alias(
                "was_observed"
            ),
            lit(None).cast(stream.schema[time_col].dataType).alias("next_at"),
        )
        self.table = KeyedTable(
            self.spark, self.out.path("filled"), self.readings.schema, [key, "next_at"]
        )
        self.days_per_part, self.n_buckets = days_per_part, self._settle_buckets(
            n_buckets
        )
        self.table.part_by = (
            self._period(col("next_at")) * self.n_buckets + self._bucket()
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"filled": self.readings.writeStream.foreachBatch(self._absorb)}

    def result(self) -> DataFrame:
        return self.table.read().drop("was_observed", "next_at")

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_version(batch_id):
            return
        event_time = quoted_col(self.time)
        derived_values = struct(*columns(self.measures), "next_at")
        affected_df = self._affected_rows(batch_df).withColumn(
            "_stored", derived_values
        )
        # The row before the earliest new reading keeps its fills to seed the forward fill; later fills are reset.
        unfilled_df = affected_df.withColumns(
            {
                name: when(
                    col("was_observed")[i] | (event_time < col("_earliest")),
                    quoted_col(name),
                )
                for i, name in enumerate(self.measures)
            }
        )
        combined_df = checkpoint(
            unfilled_df.drop("_earliest").unionByName(
                batch_df, allowMissingColumns=True
            )
        )
        window = RangeWindow(combined_df, [self.time, self.key], self.series)
        max_time = lit(MAX_TIMESTAMP).cast(combined_df.schema[self.time].dataType)
        fills = {name: window.last_present(quoted_col(name)) for name in self.measures}
        refilled_df = window.with_columns(
            {**fills, "next_at": coalesce(window.following(event_time), max_time)}
        )
        # A row with a new successor can move to another partition, so its old version is deleted.
        versions = array_distinct(array_compact(array("next_at", "_stored.next_at")))
        changes_df = refilled_df.filter(
            ~derived_values.eqNullSafe(col("_stored"))
        ).select(
            *columns(data_columns(self.readings, "next_at")),
            posexplode(versions).alias("_age", "next_at"),
        )
        self.table.merge(changes_df, batch_id, delete_if=col("_age") > 0)

    def _settle_buckets(self, requested_buckets: int) -> int:
        path = self.out.path("n_buckets")
        if self.table.is_new():
            filesystem.write_bytes(self.spark, path, b"%d" % requested_buckets)
        return (
            int(filesystem.read_bytes(self.spark, path))
            if filesystem.exists(self.spark, path)
            else 1
        )

    def _bucket(self) -> Column:
        return pmod(xxhash64(quoted_col(self.series)), lit(self.n_buckets))

    def _period(self, timestamp: Column) -> Column:
        return floor(unix_date(timestamp.cast("date")) / self.days_per_part)

    def _affected_rows(self, batch_df: DataFrame) -> DataFrame:
        """Return each series' stored rows, starting just before its ``_earliest`` reading in the batch."""
        earliest = F.min(quoted_col(self.time))
        by_bucket_df = (
            batch_df.groupBy(self._bucket())
            .agg(self._period(earliest))
            .toDF("bucket", "period")
        )
        if self.table.is_new() or not (
            first_periods := dict(by_bucket_df.dropna().collect())
        ):
            return batch_df.withColumn("_earliest", quoted_col(self.time)).limit(0)

        def is_affected(partition_id: int) -> bool:
            period, bucket = divmod(partition_id, self.n_buckets)
            return period >= first_periods.get(bucket, math.inf)

        recent_df = self.table.read(is_affected)
        by_series_df = batch_df.groupBy(quoted_col(self.series)).agg(
            earliest.alias("_earliest")
        )
        return join_lookup(recent_df, by_series_df, self.series, self.key).filter(
            "next_at >= _earliest"
        )
