import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, lit

from tablewright.llm.grouping import digest_ids
from tablewright.llm.list_ranking import rank_list
from tablewright.llm.prefix_trie import PrefixTrie
from tablewright.llm.queries import describe_shared_prefixes
from tests.llm.samples import EDGE_CASE_TEXTS, with_colliding_columns
from tests.support import assert_rows_equal, table

# All chat turns in this file are synthetic test data.
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def build_reference_trie(
    conversations: dict[int, list[tuple[str, str]]],
) -> tuple[list[tuple], list[tuple]]:
    """Return the expected trie nodes and conversation ends, using a depth-first traversal."""
    nodes = []
    ends = []
    step = 0
    n_leaves = 0
    saved_tokens = 0
    stack = [(sorted(conversations), 0, None, None)]
    while stack:
        conv_ids, depth, parent, entry_state = stack.pop()
        if entry_state:
            *node_stats, leaves_before, saved_before, entry_step = entry_state
            subtree_totals = n_leaves - leaves_before, saved_tokens - saved_before
            nodes.append(
                (
                    conv_ids[0],
                    depth,
                    parent,
                    len(conv_ids),
                    *node_stats,
                    *subtree_totals,
                    entry_step,
                    step,
                )
            )
        else:
            children = defaultdict(list)
            for conv_id in conv_ids:
                if len(conversations[conv_id]) == depth:
                    ends.append((conv_id, conv_ids[0], depth))
                else:
                    children[conversations[conv_id][depth]].append(conv_id)
            n_words = depth and len(
                conversations[conv_ids[0]][depth - 1][1].encode().split()
            )
            stack.append(
                (
                    conv_ids,
                    depth,
                    parent,
                    (len(children), n_words, n_leaves, saved_tokens, step),
                )
            )
            stack += [
                (child, depth + 1, conv_ids[0], None)
                for child in reversed(children.values())
            ]
            n_leaves = n_leaves + (not children)
            saved_tokens = saved_tokens + (len(conv_ids) - 1) * n_words
        step += 1
    return nodes, ends


def test_shared_prefixes_handle_nulls_ties_and_duplicate_rows(spark):
    rows = [
        *[(1, None, None, "hi there"), (1, 5, "bot", "a b c")],
        *[(2, 0, "", "hi there"), (2, 1, "bot", "a b c"), (2, 1, "bot", "a b c")],
        *[(10, 0, "", "hi there"), (10, 7, "bot", "a b c")],
        *[(4, 0, "x", None), (4, 0, "y", ""), (5, 3, "y", None), (5, 3, "x", "")],
        (None, 0, "user", "belongs to no conversation"),
    ]
    turns = with_colliding_columns(table(spark, TURNS_SCHEMA, rows)).withColumns(
        {"depth": lit(9), "n_tokens": lit("no")}
    )
    expected = [
        (1, 0, None, 6, 2, 2, 10, "7"),
        (1, 1, 1, 3, 1, 1, 10, ""),
        (1, 2, 1, 3, 1, 1, 6, "1,10"),
        (2, 3, 1, 1, 0, 1, 0, "2"),
        (4, 1, 1, 2, 1, 1, 0, ""),
        (4, 2, 4, 2, 0, 1, 0, "4,5"),
    ]
    result = describe_shared_prefixes(
        turns, table(spark, "conv_id long", [[7], [7], [1], [None]])
    )
    assert_rows_equal(
        result, [(*row, sha256(ends.encode()).hexdigest()) for *row, ends in expected]
    )


def test_wide_skewed_and_deep_trie_matches_reference(spark):
    rng = random.Random(0)
    turn_pool = [
        (role, text or "") for role in ("user", "bot") for text in EDGE_CASE_TEXTS[:9]
    ]
    conversations = {
        conv_id: rng.choices(turn_pool[:: 1 + conv_id % 5], k=conv_id % 7)
        for conv_id in range(-50, 400)
    }
    conversations |= dict.fromkeys(range(1_000, 1_300), turn_pool[5:8])
    conversations[500] = [
        ("user", EDGE_CASE_TEXTS[-1]),
        *rng.choices(turn_pool, k=2_500),
    ]
    conversations[501] = conversations[500][:1_700] + turn_pool[:3]
    rows = [
        (conv_id, 3 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    ids_df = table(spark, "conv_id long", zip(conversations))
    trie = PrefixTrie.build(
        table(spark, TURNS_SCHEMA, rows), more_ids=ids_df, block_size=100
    )
    expected_nodes, expected_ends = build_reference_trie(conversations)
    assert_rows_equal(trie.nodes, expected_nodes)
    assert_rows_equal(trie.ends, expected_ends)


def test_supports_custom_column_names_string_ids_and_token_counts(spark):
    rows = [
        ("b", 0, "user", "same", 40),
        ("a", 0, "user", "same", 40),
        ("a", 1, "bot", "own", None),
    ]
    turns = table(spark, "chat string, no int, who string, said string, size int", rows)
    nodes = PrefixTrie.build(
        turns, "chat", "no", "who", "said", n_tokens=col("size")
    ).nodes
    assert_rows_equal(
        nodes.select("conv_id", "depth", "saved_tokens"),
        [("a", 0, 40), ("a", 1, 40), ("a", 2, 0)],
    )


def test_empty_input_produces_no_nodes(spark):
    assert_rows_equal(describe_shared_prefixes(table(spark, TURNS_SCHEMA, [])), [])


def test_rank_list_ranks_list_without_locality_over_multiple_levels(spark):
    order = random.Random(1).sample(range(10**9), 2_000)
    links = table(
        spark,
        "element long, successor long",
        zip(order, [*order[1:], None], strict=True),
    )
    ranked = rank_list(links, col("element"), block_size=150)
    assert_rows_equal(ranked.select("position", "element"), enumerate(order))


def test_rank_list_rejects_cycles(spark):
    with pytest.raises(Exception, match="cycle"):
        rank_list(
            table(spark, "element long, successor long", [(1, 2), (2, 3), (3, 1)]),
            col("element"),
        )


def test_digest_ids_hashes_multi_block_group_in_numeric_order(spark):
    groups = {"many": range(-20_000, 60_000, 7), "one": [5]}
    df = table(
        spark,
        "name string, id long",
        ((name, row_id) for name, ids in groups.items() for row_id in ids),
    )
    expected = (
        (name, sha256(",".join(map(str, ids)).encode()).hexdigest())
        for name, ids in groups.items()
    )
    assert_rows_equal(digest_ids(df.repartition(5), ["name"], "id", "digest"), expected)
