"""Test that corpus jobs handle every row of edge-case tables and return no rows for empty ones."""

from contextlib import closing

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tablewright.llm import queries
from tests.llm.samples import EDGE_CASE_TEXTS
from tests.support import NAN, Results, rows_of, make_data_dir

ROW_WISE_QUERIES = [
    queries.score_toxicity,
    queries.group_near_duplicates,
    queries.remove_repeated_lines,
    queries.encode_and_decode_documents,
    queries.store_and_reread_tokens,
    queries.extract_articles,
    queries.report_personal_data,
    queries.flag_benchmark_leaks,
    queries.identify_languages,
]
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (6, EDGE_CASE_TEXTS[6]),
    (6, "another text"),
    (None, "no id"),
    (None, None),
]
LANGUAGES = {doc_id: "ab"[doc_id % 2] for doc_id in range(12)}
RESULT_NAMES = (
    "ids spans score held_out fingerprint rank start label vector toxic text".split()
)
TABLES = {
    "documents": [
        {"doc_id": key, "text": text, "lang": LANGUAGES.get(key)} for key, text in ROWS
    ],
    "pages": [{"page_id": key, "html": text} for key, text in ROWS],
    "labels": [{"doc_id": key, "toxic": key and key % 2} for key, _ in ROWS],
    "benchmark": [{"item_id": key, "text": text} for key, text in ROWS[:8]],
    "embeddings": [
        {"vec_id": key, "embedding": vector}
        for key, vector in [
            (0, [1.0]),
            (0, [1.0]),
            (1, [0.5, 9.0]),
            (None, [1.0]),
            (50, None),
            (100, [NAN]),
        ]
    ],
}


@pytest.fixture(scope="module", params=[ROWS, []], ids=["awkward", "empty"])
def rows(request) -> list[tuple]:
    return request.param


@pytest.fixture(scope="module")
def results(spark, data_dir, tmp_path_factory, rows):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    input_dir = make_data_dir(
        data_dir,
        corpus_dir,
        **{name: records[: len(rows)] for name, records in TABLES.items()},
    )
    for name in TABLES:
        table = pq.read_table(path := corpus_dir / f"{name}.parquet")
        for extra_column in set(RESULT_NAMES) - set(table.column_names):
            table = table.append_column(extra_column, pa.repeat("extra", len(table)))
        pq.write_table(table, path)
    jobs = [corpus_pipeline.run, queries.find_nearest_embeddings, *ROW_WISE_QUERIES]
    with closing(
        Results(spark, input_dir, tmp_path_factory.mktemp("outputs"), jobs)
    ) as query_results:
        yield query_results


@pytest.mark.parametrize("query", ROW_WISE_QUERIES)
def test_returns_one_output_row_per_input_row(results, rows, query):
    assert sorted(results[query][0].to_pylist(), key=str) == sorted(
        (key for key, _ in rows), key=str
    )


def test_nearest_neighbor_search_skips_invalid_vectors(results, rows):
    expected = [{"query_id": 0, "rank": 1, "vec_id": 1, "score": 256 * 128}]
    assert rows_of(results[queries.find_nearest_embeddings]) == expected[: len(rows)]


def test_pipeline_drops_duplicates_and_texts_without_letters(results, rows):
    texts = results[corpus_pipeline.run]["text"].to_pylist()
    assert bool(texts) == bool(rows) and len(set(texts)) == len(texts)
    assert EDGE_CASE_TEXTS[6] not in texts and all(
        any(map(str.isalpha, text)) for text in texts
    )
