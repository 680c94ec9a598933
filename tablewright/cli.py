"""Command-line interface to load, clean or inspect files, fit or apply a model, or run a built-in job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.delimited import ENCODINGS, Dialect
from tablewright.functions.text import NON_NUMERIC_CHAR
from tablewright.plans.cleaning import MISSING_STRATEGIES, CleaningSteps, clean_files
from tablewright.plans.ingestion import ingest_json_splits
from tablewright.plans.inspection import inspect_files
from tablewright.plans.ordered_cleaning import clean_in_file_order
from tablewright.plans.table_models import fit_table_model, score_new_rows
from tablewright.queries.catalog import discover_queries
from tablewright.runtime import with_default_settings, get_session, get_shuffle_settings
from tablewright.sources import filesystem
from tablewright.sources.tables import OutputFolder

SPLITS_HELP = (
    "each split's path within the input; else its folders are named split_name=NAME"
)


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:36}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tablewright").setLevel(logging.INFO)
    spark = get_session(master=options.master)
    with with_default_settings(spark, get_shuffle_settings(spark, options.input)):
        result_df = options.job(spark, options)
        if options.show:
            _print_tables(result_df, options.output, options.show)


def _print_tables(result_df: DataFrame, output_dir: str | None, n_rows: int) -> None:
    reports = (
        OutputFolder(output_dir).read_reports(result_df.sparkSession)
        if output_dir
        else {}
    )
    for title, df in {**reports, "result": result_df}.items():
        print(title)
        df.show(n_rows)


def _run_clean(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    steps = CleaningSteps(
        drop_duplicates=options.drop_duplicates,
        rename=dict(options.rename),
        parse_numeric=options.parse_numeric,
        strip_pattern=options.strip_pattern,
        extract_number=dict(
            argument.partition("=")[::2] for argument in options.extract_number
        ),
        missing=options.missing,
        missing_in=options.missing_in or None,
        report_outliers=options.report_outliers,
        strip_prefix=dict(options.strip_prefix),
        melt=options.melt,
        melt_ids=options.melt_ids or None,
        split=dict([*options.split, *options.split_fixed]),
    )
    dialect = Dialect.of(options.sep, options.encodings)
    return clean_files(
        spark, options.input, options.output, steps, options.schema, dialect
    )


def _run_inspect(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    decisions_df = spark.read.parquet(options.decisions) if options.decisions else None
    dialect = Dialect.of(options.sep, options.encodings)
    return inspect_files(
        spark,
        options.input,
        options.output,
        options.missing_threshold,
        options.schema,
        decisions_df,
        dialect,
    )


def _run_clean_table(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return clean_in_file_order(spark, options.input, options.output, options.backward)


def _run_merge_splits(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    split_paths = {
        name: filesystem.join(options.input, path) for name, path in options.splits
    }
    return ingest_json_splits(spark, split_paths or options.input, options.output).rows


def _run_fit(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    train_df = spark.read.parquet(options.input)
    return fit_table_model(
        train_df, options.label, options.features, options.output
    ).transform(train_df)


def _run_score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return score_new_rows(
        spark.read.parquet(options.input), options.model, options.output
    ).all_rows()


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    query = discover_queries()[options.query]
    if not options.output:
        return query(spark, options.input)
    output_folder = OutputFolder.claim(spark, options.output)
    accepts_output = "output" in inspect.signature(query).parameters
    return output_folder.write(
        "result",
        query(
            spark,
            options.input,
            **({"output": output_folder.root} if accepts_output else {}),
        ),
    )


def _parse_assignment(argument: str) -> tuple[str, str]:
    name, separator, value = argument.partition("=")
    if not (name and separator and value):
        raise argparse.ArgumentTypeError(f"expected COLUMN=VALUE, not {argument!r}")
    return name, value


def _parse_split_positions(argument: str) -> tuple[str, list[int]]:
    name, positions = _parse_assignment(argument)
    return name, [int(position) for position in positions.split(",")]


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, or all local cores",
    )
    common_parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print per table"
    )

    io_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    io_parser.add_argument("input", help="a delimited file, or a folder of them")
    io_parser.add_argument("output", help="the folder for the results")
    io_parser.add_argument(
        "--schema", help="columns to load, such as 'town string, n long'; else inferred"
    )
    io_parser.add_argument(
        "--sep", help="the delimiter, or several to choose from; else comma, ; tab or |"
    )
    io_parser.add_argument(
        "--encodings",
        nargs="+",
        choices=ENCODINGS,
        help="the encodings to try, in order",
    )

    parser = argparse.ArgumentParser(prog="tablewright", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made jobs")

    clean_parser = subparsers.add_parser(
        "clean", parents=[io_parser], help="clean delimited files into CSV"
    )
    clean_parser.set_defaults(job=_run_clean)
    _add_cleaning_arguments(clean_parser)

    inspect_parser = subparsers.add_parser(
        "inspect", parents=[io_parser], help="find and repair the issues of each file"
    )
    inspect_parser.set_defaults(job=_run_inspect)
    inspect_parser.add_argument(
        "--missing-threshold",
        type=float,
        default=0.5,
        help="share of gaps that is too high",
    )
    inspect_parser.add_argument(
        "--decisions",
        help="a Parquet table of decisions; without it, all repairs are made",
    )

    def add_job(
        name: str, job: Callable, help_text: str, input_help: str
    ) -> argparse.ArgumentParser:
        job_parser = subparsers.add_parser(
            name, parents=[common_parser], help=help_text
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument("input", help=input_help)
        job_parser.add_argument("output", help="a new folder for the results")
        return job_parser

    clean_table_parser = add_job(
        "clean-table",
        _run_clean_table,
        "drop copies and fill gaps in file order",
        "a Parquet table",
    )
    clean_table_parser.add_argument(
        "--backward",
        nargs="+",
        default=(),
        metavar="COLUMN",
        help="fill from later rows",
    )

    merge_parser = add_job(
        "merge-splits",
        _run_merge_splits,
        "load JSON splits as one table",
        "a folder of JSON lines",
    )
    merge_parser.add_argument(
        "--splits",
        nargs="+",
        default=(),
        type=_parse_assignment,
        metavar="NAME=PATH",
        help=SPLITS_HELP,
    )

    fit_parser = add_job(
        "fit", _run_fit, "save a classifier with all its preparation", "a Parquet table"
    )
    fit_parser.add_argument("--label", required=True, help="the column of class names")
    fit_parser.add_argument(
        "--features",
        nargs="+",
        required=True,
        metavar="COLUMN",
        help="what to learn from",
    )

    score_parser = add_job(
        "score", _run_score, "apply what 'fit' saved to raw rows", "a Parquet table"
    )
    score_parser.add_argument(
        "--model", required=True, help="the folder that 'fit' wrote"
    )

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run a ready-made job"
    )
    run_parser.set_defaults(job=_run)
    run_parser.add_argument(
        "query",
        choices=discover_queries(),
        metavar="job",
        help="a name that 'list' prints",
    )
    run_parser.add_argument("input", help="the folder of the Parquet tables")
    run_parser.add_argument(
        "--output", help="the folder for the job's own tables and for its 'result'"
    )
    return parser


def _add_cleaning_arguments(parser: argparse.ArgumentParser) -> None:
    def add_list_option(
        flag: str, metavar: str, help_text: str, value_type=str
    ) -> None:
        parser.add_argument(
            flag,
            nargs="+",
            default=(),
            type=value_type,
            metavar=metavar,
            help=help_text,
        )

    parser.add_argument(
        "--drop-duplicates", action="store_true", help="keep the first of equal rows"
    )
    add_list_option(
        "--rename", "OLD=NEW", "rename columns, all at once", _parse_assignment
    )
    add_list_option("--parse-numeric", "COLUMN", "read money-like text as numbers")
    parser.add_argument(
        "--strip-pattern", default=NON_NUMERIC_CHAR, help="what to delete before that"
    )
    add_list_option(
        "--extract-number",
        "COLUMN=NEW",
        "put the first whole number into NEW, or else COLUMN_num",
    )
    parser.add_argument(
        "--missing",
        choices=MISSING_STRATEGIES,
        default="keep",
        help="what to do with gaps",
    )
    add_list_option("--missing-in", "COLUMN", "apply that to these columns only")
    parser.add_argument(
        "--report-outliers",
        action="store_true",
        help="report values outside the fences",
    )
    add_list_option(
        "--strip-prefix",
        "COLUMN=CHARACTERS",
        "strip leading characters",
        _parse_assignment,
    )
    add_list_option(
        "--melt", "COLUMN", "turn these columns into rows of variable and value"
    )
    add_list_option(
        "--melt-ids", "COLUMN", "keep only these columns beside the melted ones"
    )
    add_list_option(
        "--split", "COLUMN=DELIMITER", "split text into part columns", _parse_assignment
    )
    add_list_option(
        "--split-fixed",
        "COLUMN=2,4",
        "split text at fixed positions",
        _parse_split_positions,
    )
