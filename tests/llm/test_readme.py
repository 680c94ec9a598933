import os
import re
from importlib.resources import files


def test_readme_example_runs(spark, data_dir, folder):
    [example] = re.findall(
        r"(?s)```python\n(.*?)```", (files("tablewright.llm") / "README.md").read_text()
    )
    namespace = {
        "tables": data_dir,
        "vocabularies": os.environ["TOKENIZER_DIR"],
        "output": folder,
    }
    exec(example, namespace)
    assert set(namespace["tokens"]) == {50256}
