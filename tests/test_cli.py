import csv
import json
from pathlib import Path

import pytest

from tablewright.cli import main
from tests.support import assert_rows_equal, table

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def inbox(tmp_path) -> str:
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        'Town,Price,Born\nOslo,"$1,200",03141990\nOslo,"$1,200",03141990\n'
    )
    (input_dir / "b.txt").write_bytes(
        "born;town;price\nunknown;Orléans;NA\n".encode("latin-1")
    )
    return str(input_dir)


def test_clean_applies_selected_steps(inbox, tmp_path):
    steps = "--drop-duplicates --rename town=city --parse-numeric price --missing mean --split-fixed born=2,4"
    main(["clean", inbox, str(tmp_path / "out"), *steps.split()])
    output_rows = []
    for path in Path(tmp_path, "out", "cleaned").glob("*.csv"):
        header, *records = csv.reader(path.read_text(encoding="utf-8").splitlines())
        assert header == [
            "city",
            "price",
            "born",
            "born_part0",
            "born_part1",
            "born_part2",
        ]
        output_rows += records
    assert sorted(output_rows) == [
        ["Orléans", "1200.0", "unknown", "un", "kn", "own"],
        ["Oslo", "1200.0", "03141990", "03", "14", "1990"],
    ]


def test_inspect_uses_explicit_schema(spark, inbox, tmp_path):
    main(
        [
            "inspect",
            inbox,
            str(tmp_path / "out"),
            "--schema",
            "price string",
            "--show",
            "0",
        ]
    )
    repaired_df = spark.read.parquet(str(tmp_path / "out" / "repaired"))
    assert_rows_equal(repaired_df, [("a.csv", 0, "1200", 1), ("b.txt", 0, "UNK", 1)])


def test_inspect_with_decisions_applies_only_accepted_repairs(spark, inbox, folder):
    issue_schema = "file_path string, record_no long, col_name string, rule_no int"
    schema = f"{issue_schema}, accepted boolean, decision_id long"
    decisions = [
        ("a.csv", 0, "price", 6, True, 0),
        ("b.txt", 0, "price", 2, True, 1),
        ("b.txt", 0, "price", 2, False, 2),
    ]
    table(spark, schema, decisions).selectExpr("*", "0 AS decided_at").write.parquet(
        f"{folder}/clicks"
    )
    main(
        [
            "inspect",
            inbox,
            f"{folder}/out",
            "--schema",
            "price string",
            "--decisions",
            f"{folder}/clicks",
        ]
    )
    expected = [
        ("a.csv", 0, "1200", 1),
        ("a.csv", 1, "$1,200", 0),
        ("b.txt", 0, None, 0),
    ]
    assert_rows_equal(spark.read.parquet(f"{folder}/out/repaired"), expected)


@pytest.mark.parametrize(
    ("job", "tables"),
    [("duplicate_counts", []), ("parse_currency_strict", ["amounts"])],
)
def test_run_executes_named_job_and_writes_result(awkward_dir, tmp_path, job, tables):
    main(["run", job, awkward_dir, "--output", str(tmp_path)])
    assert sorted(path.name for path in tmp_path.iterdir() if path.is_dir()) == [
        *tables,
        "result",
    ]


def test_list_prints_each_job_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert "scan_issues" in descriptions and all(
        text.endswith(".") for text in descriptions.values()
    )


def test_rejects_malformed_step_argument(capsys):
    with pytest.raises(SystemExit):
        main(["clean", "in", "out", "--rename", "town"])
    assert "COLUMN=VALUE" in capsys.readouterr().err


def test_merges_cleans_fits_and_scores_json_splits(spark, tmp_path):
    rows = [("Oslo", "north"), (None, "north"), ("Bern", "south"), (None, "south")] * 2
    (tmp_path / "a.jsonl").write_text(
        "\n".join(json.dumps({"town": town, "kind": kind}) for town, kind in rows)
    )
    commands = [
        "merge-splits ~ ~/merged --splits train=a.jsonl",
        "clean-table ~/merged/rows ~/cleaned",
        "fit ~/cleaned ~/model --label kind --features town",
        "score ~/merged/rows ~/scored --model ~/model",
    ]
    for command in commands:
        main([arg.replace("~", str(tmp_path)) for arg in f"{command} --show 0".split()])
    scored_df = spark.read.parquet(str(tmp_path / "scored" / "predictions")).select(
        "town", "predicted_name"
    )
    assert_rows_equal(scored_df, [("Oslo", "north")] * 2 + [("Bern", "south")] * 6)
