import random
import re
import string

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tablewright.llm import components, queries
from tablewright.llm.components import connected_components
from tablewright.llm.grouping import with_group_aggregates
from tablewright.llm.simhash import SimHash
from tablewright.runtime import materialize, with_settings
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_words,
    collect_checking_colliding_columns,
    with_colliding_columns,
)
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    rows_of,
    read_table_rows,
    table,
)


def fingerprint(text: str | None) -> int:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_component_labels(
    fingerprints: list[int], labels: list[int], max_distance: int = 3
) -> list[int]:
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    labels = np.array(labels)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    while (
        labels != (min_labels := np.where(adjacency, labels, labels.max()).min(axis=1))
    ).any():
        labels = min_labels
    return labels.tolist()


def test_query_matches_brute_force(spark, data_dir):
    rows = read_table_rows(data_dir, "documents")
    ids = [row["doc_id"] for row in rows]
    fingerprints = [fingerprint(row["text"]) for row in rows]
    expected = zip(
        ids,
        (f"{bits:016x}" for bits in fingerprints),
        reference_component_labels(fingerprints, ids),
        strict=True,
    )
    assert_rows_equal(queries.group_near_duplicates(spark, data_dir), expected)


@pytest.mark.parametrize(
    "method", [SimHash(cell_size=16), SimHash(max_distance=2, shared_blocks=1)]
)
def test_dense_clusters_and_chains_stay_connected(spark, method):
    rng = random.Random(0)

    def flip_random_bits(bits: int, n_flips: int) -> int:
        return bits ^ sum(1 << position for position in rng.sample(range(64), n_flips))

    hashes = [rng.getrandbits(64) for _ in range(200)]
    hashes += [flip_random_bits(hashes[0], rng.randint(0, 4)) for _ in range(500)]
    for _ in range(150):
        hashes.append(flip_random_bits(hashes[-1], rng.choice([1, 2, 3, 3, 3, 4])))
    fingerprints = np.unique(np.array(hashes, np.uint64)).view(np.int64).tolist()
    edges = method.links(table(spark, "fingerprint long", zip(fingerprints)))
    roots = zip(
        fingerprints,
        reference_component_labels(fingerprints, fingerprints, method.max_distance),
        strict=True,
    )
    assert_rows_equal(
        connected_components(edges),
        [(node, root) for node, root in roots if node != root],
    )


def test_groups_edge_case_rows_and_keeps_one_row_per_group(spark):
    original = make_random_words(random.Random(1), 2_000)
    texts = [
        *EDGE_CASE_TEXTS,
        original,
        original,
        original.upper() + " more",
        "no id here",
        "same id, other text",
    ]
    ids = [*range(len(EDGE_CASE_TEXTS)), 50, 50, 51, None, 51]
    input_df = with_colliding_columns(documents(spark, texts, ids))
    fingerprints = list(map(fingerprint, texts))
    root_indices = reference_component_labels(fingerprints, list(range(len(texts))))
    groups = SimHash().groups(input_df).withColumn("fingerprint", F.hex("fingerprint"))
    assert_rows_equal(
        groups,
        [
            (doc_id, f"{bits:X}", ids[root])
            for doc_id, bits, root in zip(ids, fingerprints, root_indices)
        ],
    )
    deduplicated_rows = collect_checking_colliding_columns(
        SimHash().deduplicate(input_df)
    )
    assert len(deduplicated_rows) == len(set(root_indices)) == len(texts) - 5
    assert {tuple(row.values()) for row in deduplicated_rows} == {
        (ids[root], texts[root]) for root in root_indices
    }


def test_deduplicate_handles_empty_table(spark):
    assert_rows_equal(SimHash().deduplicate(documents(spark, [])), [])


def test_connected_components_salts_all_joins_for_hub_node(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        components,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or materialize(df),
    )
    star_edges = spark.range(3_000).selectExpr("id", "1500L AS hub")
    assert_rows_equal(
        connected_components(star_edges), [(node, 0) for node in range(1, 3_000)]
    )
    joins = re.findall(r"Join \[.*?\]", "".join(plans))
    assert joins and all("_salt" in join_keys for join_keys in joins)


def test_deduplicate_shuffles_texts_once_with_broadcast_disabled(spark):
    input_df = documents(
        spark, ["one row, many times"] * 50 + ["another row"], [7] * 50 + [8]
    )
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = SimHash().deduplicate(input_df)
        assert get_physical_plan(deduplicated_df).count(
            "Exchange hashpartitioning"
        ) == len(["texts", "dropped keys"])
        assert_rows_equal(
            deduplicated_df, [(7, "one row, many times"), (8, "another row")]
        )


def test_group_aggregates_use_salted_join_for_skewed_key(spark):
    skewed_key_expr = (
        "CASE WHEN id < 2000 THEN 0 WHEN id < 2998 THEN id - id % 2 ELSE id END"
    )
    df = spark.range(3_000).withColumn("k", expr(skewed_key_expr))
    joined = with_group_aggregates(df, "k", ["id"], {"least": F.min("id")}, min_rows=2)
    assert sorted(
        row["id"] for row in rows_of(joined) if row["least"] == row["k"]
    ) == list(range(2_998))
    assert re.search(r"hashpartitioning\(k#\w+, _salt", get_physical_plan(joined))
