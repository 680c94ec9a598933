import re
from pathlib import Path

from tablewright.queries.datasets import accounts


def test_readme_examples_run(spark, awkward_dir, folder):
    accounts(spark, awkward_dir).write.parquet(f"{folder}/inbox")
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    namespace = {
        "tables": awkward_dir,
        "inbox": f"{folder}/inbox",
        "output": f"{folder}/output",
    }
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example, namespace)
    assert 0 < namespace["filled"].count() < namespace["accounts"].count()
    assert {row.label_name for row in namespace["scored"].collect()} == {
        "short",
        "long",
        None,
    }
    assert (
        namespace["tiers"].count()
        == namespace["accounts"].filter("tier IS NULL").count()
    )
    assert (
        sum(row.n_issues for row in namespace["tally"].collect())
        == namespace["issues"].count()
    )
