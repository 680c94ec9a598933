from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr

from tablewright.plans.ingestion import ingest_json_splits
from tablewright.sources.json_splits import merge_json_splits
from tests.support import assert_rows_equal

SPLITS = {
    "train": [
        '{"id": 1, "label": 1, "meta": {"tags": [{"w": 2}], "OBJECT<a.`b": ""}, "mixed": 1.50, "gone": {}}',
        " ",
        '{"id": 2, "label": 0, "meta": {"tags": []}, "mixed": 2, "void": null}',
    ],
    "validation": [
        '{"id": 3, "label": 1.0, "meta": {"tags": [{"w": 0.5}, null]}, "mixed": {"x": [1]}}'
    ],
    "test": ['{"id": "04", "label": null, "ok": true}'],
}


def stored(directory: Path, splits: dict[str, list[str]]) -> dict[str, str]:
    for name, lines in splits.items():
        (directory / f"{name}.jsonl").write_text("\n".join(lines))
    return {name: str(directory / f"{name}.jsonl") for name in splits}


def test_nested_fields_are_merged_widened_and_reported(spark, tmp_path):
    merged = ingest_json_splits(
        spark, stored(tmp_path, SPLITS), output_dir := str(tmp_path / "out")
    )
    field_types = {
        "id": ("integer", "integer", "text", "text", True),
        "label": ("integer", "float", None, "float", True),
        "meta.OBJECT<a\\.`b": ("text", None, None, "text", False),
        "meta.tags[].w": ("integer", "float", None, "float", True),
        "mixed": ("float", "object", None, "text", True),
        "ok": (None, None, "boolean", "boolean", False),
        "void": (None, None, None, "text", False),
    }
    fields = [
        (path, *split_type, *type_info[3:])
        for path, type_info in field_types.items()
        for split_type in zip(SPLITS, type_info)
    ]
    assert_rows_equal(merged.fields(), fields)
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/reports/differences"),
        [f for f in fields if f[4] or not f[2]],
    )
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/reports/splits"),
        zip(SPLITS, (2, 1, 1), strict=True),
    )
    assert (
        spark.read.parquet(f"{output_dir}/rows/split_name=test").schema == merged.schema
    )
    value = expr("coalesce(string(float_value), string(boolean_value), text_value)")
    non_null_values = {
        "id": {"1": "1", "2": "2", "3": "3", "04": "04"},
        "label": {"1": "1.0", "2": "0.0", "3": "1.0"},
        "meta.OBJECT<a\\.`b": {"1": ""},
        "meta.tags[].w": {"1": "[2.0]", "2": "[]", "3": "[0.5,null]"},
        "mixed": {"1": "1.50", "2": "2", "3": '{"x": [1]}'},
        "ok": {"04": "true"},
    }
    cells_df = merged.cells(key=col("id")).select("field_path", "key", value)
    keys = non_null_values["id"]
    assert_rows_equal(
        cells_df,
        [
            (path, key, non_null_values.get(path, {}).get(key))
            for path in field_types
            for key in keys
        ],
    )


def test_single_record_widens_inferred_type(spark, tmp_path):
    lines = ['{"a": 1, "b": 2, "c": 3}'] * 5_000 + [
        '{"a": "", "b": 1e3, "c": 99999999999999999999}'
    ]
    merged = merge_json_splits(spark, stored(tmp_path, {"train": lines}))
    assert merged.schema.simpleString() == "struct<a:string,b:double,c:double>"
    assert_rows_equal(
        merged.rows.distinct(), [("1", 2.0, 3.0, "train"), ("", 1e3, 1e20, "train")]
    )


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("[1]", "not JSON objects"),
        ('{"a": ', "MALFORMED"),
        ('{"split_name": 1}', "needed"),
    ],
)
def test_invalid_lines_raise(spark, tmp_path, line, complaint):
    with pytest.raises(Exception, match=complaint):
        merge_json_splits(spark, stored(tmp_path, {"train": ['{"a": 1}', line]}))
