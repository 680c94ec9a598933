import os
import uuid

import pyarrow as pa

from tablewright.models.model import Model
from tests.support import rows_of

N_TASKS = 96


def make_probe_model(name: str) -> Model:
    """Build a model that returns its name, the worker PID and a UUID generated on each load."""

    def load():
        load_info = {"name": name, "worker": os.getpid(), "mark": uuid.uuid4().hex}
        return lambda ids: pa.array([load_info] * len(ids))

    return Model(load, "name string, worker long, mark string")


def test_model_is_loaded_once_per_worker_across_tasks_and_jobs(spark):
    def collect_loads(model: Model, n_tasks: int) -> set[tuple]:
        output_df = spark.range(n_tasks, numPartitions=n_tasks).select(
            model("id").alias("answer")
        )
        return {tuple(row["answer"].values()) for row in rows_of(output_df)}

    model = make_probe_model("first")
    loads = collect_loads(model, N_TASKS)
    assert {name for name, *_ in collect_loads(make_probe_model("second"), 8)} == {
        "second"
    }
    loads |= collect_loads(model, N_TASKS)
    assert len(loads) == len({worker for _, worker, _ in loads}) < N_TASKS
