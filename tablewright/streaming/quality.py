"""Streaming jobs that detect data quality issues and track review decisions on them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import DataStreamWriter

from tablewright.functions.columns import quoted_col, columns, data_columns
from tablewright.operators.duplicates import row_digest
from tablewright.operators.review import (
    DECISION_ORDER,
    get_latest_decisions,
    issue_key_columns,
)
from tablewright.operators.scanner import (
    DUPLICATE_GROUP_EXPRS,
    Scanner,
    issue_counts,
    with_hints,
)
from tablewright.sources.keyed_table import KeyedTable
from tablewright.streaming.job import StreamJob, upsert_into


class ScanIssues(StreamJob):
    """Checks incoming rows against fixed ``statistics``, as returned by ``Scanner.statistics``.

    Cell issues are appended to a table under ``issues`` named after a hash of the statistics. Resuming with
    different statistics rechecks all cells, so the counts never mix two baselines. Duplicate rows are
    detected by a SHA-256 digest of their values, and each duplicate group is stored in ``copies`` with its
    row count and minimum key.
    """

    def __init__(
        self, stream: DataFrame, output: str, scanner: Scanner, statistics: DataFrame
    ):
        super().__init__(stream, output)
        if scanner.by:
            raise ValueError(
                "A stream is checked against the statistics of one whole table, not of groups."
            )
        self.issues = with_hints(scanner.cell_issues(stream, statistics))
        [digest] = statistics.selectExpr(
            "hex(bit_xor(xxhash64(to_json(struct(*)))))"
        ).first()
        self.issue_table = f"issues/{digest}"
        self.repeated = (
            stream.filter(lit(scanner.finds_duplicates))
            .groupBy(row_digest(stream, scanner.key).alias("digest"))
            .agg(
                F.min(quoted_col(scanner.key)).alias("first_key"),
                count("*").alias("n_rows"),
            )
            .filter(col("n_rows") > 1)
        )
        self.copies = KeyedTable(
            self.spark, self.out.path("copies"), self.repeated.schema, ["digest"]
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            self.issue_table.replace("/", "-"): self.append_to(
                self.issue_table, self.issues
            ),
            "copies": upsert_into(self.copies, self.repeated),
        }

    def result(self) -> DataFrame:
        """Return ``n_issues`` per column, rule and cause."""
        duplicate_counts = self.copies.read().selectExpr(
            *DUPLICATE_GROUP_EXPRS, "sum(n_rows - 1) AS n_issues"
        )
        cell_issue_counts = issue_counts(
            self.read(self.issue_table, self.issues.schema)
        )
        return cell_issue_counts.unionByName(duplicate_counts.filter("n_issues > 0"))


class UpsertDecisions(StreamJob):
    """Upserts the latest decision for each issue into the ``decisions`` table.

    The stored table is the only state: a late-arriving older decision never overwrites a newer one in it.
    """

    def __init__(self, stream: DataFrame, output: str, key: str):
        super().__init__(stream, output)
        self.key = key
        self.clicks = stream.select(
            columns(
                issue_key_columns(key) + data_columns(stream, issue_key_columns(key))
            )
        )
        self.table = KeyedTable(
            self.spark,
            self.out.path("decisions"),
            self.clicks.schema,
            issue_key_columns(key),
            DECISION_ORDER,
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"decisions": self.clicks.writeStream.foreachBatch(self._upsert)}

    def result(self) -> DataFrame:
        return self.table.read()

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(get_latest_decisions(batch_df, self.key), batch_id)
