"""Extract the main text of a web page, removing boilerplate such as menus, notices, ads and comments.

A page is parsed into a flat list of text blocks. A decision tree classifies each block using the word count and
link density of the block, its two neighbours (Kohlschütter, Fankhauser and Nejdl, 2010) and its siblings.
Tags and element names are additional features whose reliability is learned from the training data. Only HTML
parsing runs in Python; tree evaluation and text concatenation are column expressions.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, split

from tablewright.functions.columns import literal, struct_of
from tablewright.llm.html_blocks import Block, extract_blocks
from tablewright.llm.page_examples import generate_example_pages
from tablewright.llm.texts import sanitized_text, unique_column_name
from tablewright.runtime import collect_bounded, core_count

BLOCK_SEPARATOR = "\n\n"
NEIGHBOURS = {"previous": -1, "next": 1}
NEIGHBOUR_FEATURES = ("n_words", "link_density")
MAX_LABELLED_BLOCKS = 200_000


@dataclass(frozen=True)
class Split:
    """An internal decision tree node. Leaves are plain bools indicating whether to keep the block."""

    feature: str
    threshold: float
    at_most: "Split | bool"
    above: "Split | bool"


DecisionTree = Split | bool


def extract_main_text(
    df: DataFrame,
    html_col: str = "html",
    out: str = "text",
    tree: DecisionTree | None = None,
) -> DataFrame:
    """Add a column with each full page's article blocks, in order and separated by blank lines, without a shuffle.

    Null or empty pages and pages without an article yield an empty string. Malformed HTML is parsed on a
    best-effort basis. Duplicate rows are preserved, an existing ``out`` column is overwritten, and empty input
    returns an empty DataFrame. The default tree is fitted on the built-in example pages.
    """
    if tree is None:
        tree = fit_default_block_tree(df.sparkSession)
    blocks_col = unique_column_name(df, "_blocks")
    article_blocks = F.expr(
        f"filter({blocks_col}, (block, no) -> {_tree_to_sql(tree, block_features(blocks_col))})"
    )
    text = array_join(article_blocks["text"], BLOCK_SEPARATOR)
    return (
        df.withColumn(blocks_col, extract_blocks(html_col))
        .withColumn(out, text)
        .drop(blocks_col)
    )


def fit_default_block_tree(spark: SparkSession) -> DecisionTree:
    pages = generate_example_pages(spark).repartition(core_count(spark))
    return fit_block_tree(label_blocks(pages), min_leaf_size=8)


def block_features(blocks_col: str) -> dict[str, str]:
    """Return SQL feature expressions for ``block`` at index ``no``. Features of a missing neighbour are 0."""
    features = {name: f"block.{name}" for name in Block._fields if name != "text"}
    for side, offset in NEIGHBOURS.items():
        for name in NEIGHBOUR_FEATURES:
            features[f"{side}_{name}"] = (
                f"coalesce(get({blocks_col}, no + {offset}).{name}, 0)"
            )
    return {name: f"double({expr})" for name, expr in features.items()}


def label_blocks(
    pages: DataFrame, html_col: str = "html", text_col: str = "main_text"
) -> DataFrame:
    """Return the features and ``is_article`` label of every block, given pages with ground-truth main text."""
    expected_blocks = split(sanitized_text(text_col), BLOCK_SEPARATOR)
    labelled_struct = struct_of(
        block_features("blocks") | {"is_article": "array_contains(wanted, block.text)"}
    )
    pages = pages.select(
        extract_blocks(html_col).alias("blocks"), expected_blocks.alias("wanted")
    )
    return pages.selectExpr(
        f"inline(transform(blocks, (block, no) -> {labelled_struct}))"
    )


def fit_block_tree(
    labelled_df: DataFrame, max_depth: int = 14, min_leaf_size: int = 5
) -> DecisionTree:
    """Fit a tree using Gini impurity on ``label_blocks`` output of at most ``MAX_LABELLED_BLOCKS`` rows."""
    table = collect_bounded(
        labelled_df, MAX_LABELLED_BLOCKS, "The table of labelled blocks"
    )
    features = {name: table[name].to_numpy() for name in table.column_names}
    labels = features.pop("is_article")

    def build_tree(rows: np.ndarray, depth: int) -> DecisionTree:
        n_positive = int(labels[rows].sum())
        majority_label = 2 * n_positive >= len(rows)
        if depth == max_depth or n_positive in (0, len(rows)):
            return majority_label
        splits = (
            (*_find_best_split(features[name][rows], labels[rows], min_leaf_size), name)
            for name in features
        )
        impurity, threshold, name = min(splits)
        if impurity == np.inf:
            return majority_label
        left_mask = features[name][rows] <= threshold
        left = build_tree(rows[left_mask], depth + 1)
        right = build_tree(rows[~left_mask], depth + 1)
        return left if left == right else Split(name, threshold, left, right)

    return build_tree(np.arange(len(labels)), 0)


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf_size: int
) -> tuple[float, float]:
    """Return the weighted impurity and threshold of the best split on a single feature."""
    order = values.argsort()
    values, n_left = values[order], np.arange(1, len(values))
    n_right = len(values) - n_left
    positives_left = labels[order].cumsum()[:-1]
    positives_right = labels.sum() - positives_left
    impurity = positives_left * (1 - positives_left / n_left) + positives_right * (
        1 - positives_right / n_right
    )
    impurity[
        (values[:-1] == values[1:]) | (np.minimum(n_left, n_right) < min_leaf_size)
    ] = np.inf
    best = impurity.argmin()
    return float(impurity[best]), float(values[best : best + 2].mean())


def _tree_to_sql(tree: DecisionTree, features: dict[str, str]) -> str:
    if isinstance(tree, bool):
        return str(tree)
    left_sql = _tree_to_sql(tree.at_most, features)
    right_sql = _tree_to_sql(tree.above, features)
    return f"IF({features[tree.feature]} <= {literal(tree.threshold)}, {left_sql}, {right_sql})"
