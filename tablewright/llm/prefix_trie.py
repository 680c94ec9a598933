"""Build a prefix trie over conversation turns and count the tokens saved by prefix sharing.

Subtree sums are computed with an Euler tour (Tarjan and Vishkin, 1985). Each node has an entry arc and an
exit arc, and each arc's successor depends only on the node's siblings or children. List ranking then assigns
each arc its position. A subtree is the range between its root's two arcs, and its total is the difference
of two prefix sums, so the number of passes does not scale with the depth of the trie.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    lit,
    md5,
    octet_length,
    regexp_count,
    unhex,
    when,
    xxhash64,
)

from tablewright.functions.columns import quoted_col
from tablewright.llm.list_ranking import ELEMENTS_PER_BLOCK, rank_list
from tablewright.llm.texts import sanitized_text
from tablewright.operators.lookups import join_lookup
from tablewright.operators.ordering import RangeWindow
from tablewright.runtime import run_concurrently, materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
HASH_HALF_COLUMNS = ("first_half", "second_half")
DEPTHS_PER_BLOCK = 1024


@dataclass(frozen=True)
class PrefixTrie:
    """A trie in which each node is a distinct prefix of turns, whose members are the conversations sharing it.

    ``nodes`` has one row per node, keyed by ``conv_id`` (its minimum member id) and ``depth``:

    - ``parent_conv_id`` is the parent node's ``conv_id``, or null for the root, which has depth 0.
    - ``n_convs``, ``n_children`` and ``n_tokens`` count its members, its children and its last turn's tokens.
    - ``n_leaves`` and ``saved_tokens`` are subtree totals, including the node itself. Each node saves
      ``(n_convs - 1) * n_tokens`` tokens.
    - ``enter_no`` and ``exit_no`` are the tour positions of its arcs, which enclose those of its subtree.
      Children are visited in ascending ``conv_id`` order.

    ``ends`` maps each ``conv_id`` to the ``node_conv_id`` and ``depth`` of its terminal node.
    """

    nodes: DataFrame
    ends: DataFrame

    @classmethod
    def build(
        cls,
        turns: DataFrame,
        id_col: str = "conv_id",
        turn_col: str = "turn",
        role_col: str = "role",
        text_col: str = "text",
        n_tokens: Column | None = None,
        more_ids: DataFrame | None = None,
        block_size: int = ELEMENTS_PER_BLOCK,
    ) -> "PrefixTrie":
        """Build the trie from one row per turn, scanned once. ``more_ids`` adds conversations that may have no turns.

        ``n_tokens`` is a turn's token count and defaults to its word count. Turns are compared by a 128-bit
        hash of role and full text (nulls count as empty), so no text is shuffled. Null turn numbers sort first,
        ties are broken by that hash, and duplicate rows count as separate turns. Rows with a null id and all
        other columns are ignored. With no conversations, the trie has no nodes, not even a root.
        """
        role = sanitized_text(role_col)
        text = sanitized_text(text_col)
        token_count = (
            regexp_count(text, lit(WORD_PATTERN))
            if n_tokens is None
            else coalesce(n_tokens, lit(0))
        )
        hash_halves = (
            xxhash64(lit(half), octet_length(role), role, text)
            for half in HASH_HALF_COLUMNS
        )
        hashed = turns.select(
            quoted_col(id_col),
            quoted_col(turn_col),
            token_count.cast("long"),
            *hash_halves,
        )
        hashed = materialize(
            hashed.toDF("conv_id", "turn", "n_tokens", *HASH_HALF_COLUMNS).filter(
                "conv_id IS NOT NULL"
            )
        )
        prefixes = materialize(
            _hash_prefixes(hashed).unionByName(
                _root_memberships(hashed, more_ids, id_col)
            )
        )
        nodes = materialize(
            prefixes.groupBy("node", "parent", "depth").agg(
                F.min("conv_id").alias("conv_id"),
                count("*").alias("n_convs"),
                F.max("n_tokens").alias("n_tokens"),
                F.max("is_whole").alias("is_whole"),
            )
        )
        terminal_nodes = nodes.filter("is_whole").selectExpr(
            "node", "conv_id AS node_conv_id"
        )
        totals, ends = run_concurrently(
            turns.sparkSession,
            lambda: _compute_subtree_totals(_build_euler_tour(nodes, block_size)),
            lambda: join_lookup(
                prefixes.filter("is_whole"), terminal_nodes, "node", row_key="conv_id"
            ),
        )
        return cls(totals, ends.select("conv_id", "node_conv_id", "depth"))


def _hash_prefixes(hashed: DataFrame) -> DataFrame:
    """Compute each turn's ``node`` key (the prefix including it) and ``parent`` key (the prefix before it).

    A prefix is identified by the sum of its turns' hashes, each salted with its depth. Unlike a hash chain,
    the sum can be computed in parallel, so even a single huge conversation is split across many tasks.
    """
    order_cols = ["turn", *HASH_HALF_COLUMNS]
    window = RangeWindow(hashed, order_cols, "conv_id")
    numbered = window.with_columns(
        {"depth": window.position() + 1, "n_turns": window.count()}
    )
    turn_hashes = [
        xxhash64(half, "depth").cast("decimal(19)") for half in HASH_HALF_COLUMNS
    ]
    window = RangeWindow(numbered, order_cols, "conv_id", keys_like=hashed)
    prefix_sums = [window.running_sum(turn_hash) for turn_hash in turn_hashes]
    parent_sums = [
        total - turn_hash
        for total, turn_hash in zip(prefix_sums, turn_hashes, strict=True)
    ]
    return window.with_columns(
        {"node": _key(prefix_sums), "parent": _key(parent_sums)}
    ).selectExpr(
        "conv_id", "node", "parent", "depth", "n_tokens", "depth = n_turns AS is_whole"
    )


def _root_memberships(
    hashed: DataFrame, more_ids: DataFrame | None, id_col: str
) -> DataFrame:
    """Return one row per conversation, assigning it to the root node."""
    ids = hashed.selectExpr("conv_id", "false AS is_whole")
    if more_ids is not None:
        ids = ids.union(more_ids.select(quoted_col(id_col), lit(True))).filter(
            "conv_id IS NOT NULL"
        )
    zero = lit(0).cast("long")
    root_cols = {
        "node": _key([zero, zero]),
        "parent": lit(None).cast("binary"),
        "depth": zero,
        "n_tokens": zero,
    }
    return (
        ids.groupBy("conv_id")
        .agg(F.min("is_whole").alias("is_whole"))
        .withColumns(root_cols)
    )


def _key(hash_sums: list[Column]) -> Column:
    return unhex(md5(concat_ws(" ", *hash_sums)))


def _build_euler_tour(nodes: DataFrame, block_size: int) -> DataFrame:
    """Return two arcs per node, distinguished by ``is_exit``, with their ``position`` in the Euler tour.

    A node's incoming arcs are its own entry arc and its children's exit arcs. In that order, each one's
    successor is the next child's entry arc, and the last one's successor is the node's own exit arc.
    """
    incoming_arcs = nodes.selectExpr(
        "stack(2, false, node, true, parent) AS (is_exit, target)",
        "conv_id",
        "depth",
        "n_convs",
        "n_tokens",
    )
    window = RangeWindow(incoming_arcs, ["is_exit", "conv_id"], "target")
    is_exit = col("is_exit")
    target_id = window.overall(F.min, col("conv_id"))
    next_child = window.following(col("conv_id"))
    target_depth = col("depth") - is_exit.cast("long")

    def arc_id(conv_id: Column, depth: Column, is_exit_arc: Column) -> Column:
        return concat_ws(":", 2 * depth + is_exit_arc.cast("long"), conv_id)

    successor = when(
        next_child.isNotNull(), arc_id(next_child, target_depth + 1, lit(False))
    )
    arcs = window.with_columns(
        {
            "element": arc_id(col("conv_id"), col("depth"), is_exit),
            "successor": successor.when(
                target_depth >= 0, arc_id(target_id, target_depth, lit(True))
            ),
            "parent_conv_id": when(is_exit & (target_depth >= 0), target_id),
            "n_children": when(~is_exit, window.count() - 1),
        }
    )
    # Nodes with the same minimum member id form a path, which the tour descends contiguously.
    path_key = expr(f"struct(conv_id, depth DIV {DEPTHS_PER_BLOCK})")
    tour = rank_list(materialize(arcs.drop("target")), path_key, block_size)
    return materialize(tour.drop("element", "successor"))


def _compute_subtree_totals(tour: DataFrame) -> DataFrame:
    """Sum entry-arc weights per subtree, as the exclusive prefix sum at its exit minus that at its entry."""
    weights = {
        "n_leaves": expr("IF(NOT is_exit AND n_children = 0, 1L, 0L)"),
        "saved_tokens": expr("IF(NOT is_exit, (n_convs - 1) * n_tokens, 0L)"),
    }
    window = RangeWindow(tour, "position")
    prefix_sums = window.with_columns(
        {name: window.running_sum(weight) - weight for name, weight in weights.items()}
    )
    return prefix_sums.groupBy("conv_id", "depth").agg(
        *(
            F.max(name).alias(name)
            for name in ("parent_conv_id", "n_convs", "n_children", "n_tokens")
        ),
        *(expr(f"sum(IF(is_exit, {name}, -{name})) AS {name}") for name in weights),
        F.min("position").alias("enter_no"),
        F.max("position").alias("exit_no"),
    )
