"""Streaming jobs that score inference requests and compute training run metrics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, to_date
from pyspark.sql.streaming import DataStreamWriter

from tablewright.models.model import Model
from tablewright.models.tokenizing import Tokenizer
from tablewright.operators.inference import classify
from tablewright.operators.metrics import evaluate_outputs
from tablewright.plans.tasks import REQUEST_KEY, with_trimmed_task
from tablewright.sources.keyed_table import KeyedTable
from tablewright.streaming.arrivals import deduplicate_stream
from tablewright.streaming.job import StreamJob, upsert_into

EPOCH_KEY = ["run_id", "phase", "epoch_no"]


class ClassifyRequests(StreamJob):
    """Appends a label and score to ``scores`` for each unique request with a prompt and a task in ``models``."""

    def __init__(
        self,
        stream: DataFrame,
        output: str,
        tokenizer: Tokenizer,
        models: Mapping[str, Model],
    ):
        super().__init__(stream, output)
        eligible_df = with_trimmed_task(stream).filter(
            col("task").isin(*models) & col("prompt").isNotNull()
        )
        requests_df = deduplicate_stream(
            eligible_df.select(REQUEST_KEY, "sent_at", "task", "prompt"), REQUEST_KEY
        )
        self.scores = classify(requests_df, "prompt", tokenizer, models).drop("prompt")

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"scores": self.append_to("scores", self.scores)}

    def result(self) -> DataFrame:
        """Return ``n_requests`` and ``mean_score`` per send date, task and label."""
        return (
            self.read("scores", self.scores.schema)
            .groupBy(to_date("sent_at").alias("sent_on"), "task", "label_name")
            .agg(count("*").alias("n_requests"), avg("score").alias("mean_score"))
        )


class TrainingMetrics(StreamJob):
    """Upserts mean loss and accuracy per run, phase and epoch into ``metrics``, deduplicating by ``output_id``."""

    def __init__(self, stream: DataFrame, output: str):
        super().__init__(stream, output)
        is_correct = (
            (col("predicted_no") == col("label_no")).cast("int").alias("is_correct")
        )
        evaluated_df = evaluate_outputs(stream).select(
            "output_id", *EPOCH_KEY, "loss", is_correct
        )
        per_epoch = deduplicate_stream(evaluated_df, "output_id").groupBy(*EPOCH_KEY)
        self.metrics = per_epoch.agg(
            count("*").alias("n_outputs"),
            avg("loss").alias("mean_loss"),
            avg("is_correct").alias("accuracy"),
        )
        self.table = KeyedTable(
            self.spark, self.out.path("metrics"), self.metrics.schema, EPOCH_KEY
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        return {"metrics": upsert_into(self.table, self.metrics)}

    def result(self) -> DataFrame:
        return self.table.read()
