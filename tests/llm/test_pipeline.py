import random
import re

import corpus_pipeline
from tablewright.llm import queries
from tablewright.runtime import materialize
from tests.llm.samples import (
    COLLIDING_COLUMN_NAMES,
    make_random_words,
    with_colliding_columns,
)
from tests.llm.test_bpe import make_reference_encoder, read_ranks
from tests.llm.test_language import ALPHABETS
from tests.support import (
    get_physical_plan,
    rows_of,
    read_table_rows,
    table,
    values,
    make_data_dir,
)


def test_each_stage_drops_only_its_target_documents(spark, data_dir, tmp_path):
    rng, letters = random.Random(0), ALPHABETS["aa"]
    languages = [*ALPHABETS] * 10
    clean_texts = [
        "\n".join(make_random_words(rng, 60, ALPHABETS[name]) for _ in range(3))
        for name in languages
    ]
    long_line, benchmark_item, unique_line = (
        make_random_words(rng, n_words, letters) for n_words in (3_000, 30, 40)
    )
    dirty_texts = {
        100: None,
        101: "Совсем другой язык, которого здесь никто не знает",
        102: clean_texts[0],
        103: unique_line + "\n" + clean_texts[3].partition("\n")[0],
        104: long_line,
        105: long_line + " abba",
        106: f"{make_random_words(rng, 50, letters)} {benchmark_item[:80]}x{benchmark_item[82:]} {make_random_words(rng, 50, letters)}",
    }
    texts = dict(enumerate(clean_texts)) | dirty_texts
    labels = dict(enumerate(languages))
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": labels.get(doc_id),
            "n_chars": len(text or ""),
        }
        for doc_id, text in texts.items()
    ]
    input_dir = make_data_dir(
        data_dir,
        tmp_path,
        documents=rows + rows[5:6],
        benchmark=[{"text": benchmark_item}],
    )
    docs = with_colliding_columns(spark.read.parquet(f"{input_dir}/documents.parquet"))
    input_dtypes = docs.dtypes
    remaining_ids = set(texts)
    dropped_by_stage = [{100, 101}, {102}, {105}, {106}, set()]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, dropped_by_stage, strict=True
    ):
        assert docs.dtypes == input_dtypes
        docs, remaining_ids = (
            materialize(stage(spark, docs, input_dir)),
            remaining_ids - dropped_ids,
        )
        assert {row["doc_id"] for row in rows_of(docs)} == remaining_ids
    encode = make_reference_encoder(read_ranks(queries.RANK_FILE))
    result = rows_of(docs)
    assert len(result) == len(remaining_ids)
    for row in result:
        text = (texts | {103: unique_line})[row["doc_id"]]
        assert (row["text"], row["n_chars"], row["ids"]) == (
            text,
            len(text),
            encode(text),
        )
        assert all(row[name] == name for name in COLLIDING_COLUMN_NAMES)


def test_pipeline_keeps_most_documents_and_removes_duplicates(spark, data_dir):
    result = rows_of(corpus_pipeline.run(spark, data_dir))
    assert 0.8 < len(result) / len(read_table_rows(data_dir, "documents")) < 0.95
    assert len({row["text"] for row in result}) == len(result)
    assert all(
        row["n_tokens"] == len(row["ids"]) > 0 and row["is_lossless"] for row in result
    )


def test_pipeline_handles_empty_tables(spark, data_dir, tmp_path):
    input_dir = make_data_dir(data_dir, tmp_path, documents=[], benchmark=[])
    assert rows_of(corpus_pipeline.run(spark, input_dir)) == []


def test_line_deduplication_does_not_mask_leaks_or_near_duplicates(
    spark, data_dir, tmp_path
):
    rng = random.Random(1)
    answers = "A) none of the above\nB) all of the above\nC) only the first two"
    benchmark_item = f"Which of these rivers flow into the northern sea?\n{answers}"
    lines = [make_random_words(rng, 8) for _ in range(200)]
    prefix = make_random_words(rng, 40)
    suffix = make_random_words(rng, 40)
    texts = [
        f"{make_random_words(rng, 60)}\n{answers}",
        "\n".join(lines),
        "\n".join([prefix, benchmark_item, suffix, *lines[:3]]),
        "\n".join([*lines[:100], make_random_words(rng, 8), *lines[101:]]),
        "\n".join([benchmark_item, lines[0]]),
    ]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    input_dir = make_data_dir(
        data_dir, tmp_path, documents=rows, benchmark=[{"text": benchmark_item}]
    )
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    docs = materialize(corpus_pipeline.drop_repeated_lines(spark, docs, input_dir))
    assert values(docs, "text", "doc_id") == [
        *texts[:2],
        f"{prefix}\n{benchmark_item}\n{suffix}",
    ]
    assert (
        values(
            corpus_pipeline.drop_benchmark_leaks(spark, docs, input_dir),
            "text",
            "doc_id",
        )
        == texts[:2]
    )


def test_line_deduplication_preserves_edited_leak_without_python_udfs(
    spark, data_dir, tmp_path, monkeypatch
):
    rng = random.Random(3)
    question, answer, notice, first_body, second_body = (
        make_random_words(rng, n_words) for n_words in (20, 20, 20, 90, 90)
    )
    texts = [
        f"{first_body}\n{answer}\n{notice}",
        f"{second_body}\n{question}\n{answer}\n{notice}",
    ]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    # Corrupt the benchmark item so that none of its lines appears verbatim in a document.
    benchmark_item = f"{question[:30]}x{question[32:]} {answer[:30]}x{answer[32:]}"
    input_dir = make_data_dir(
        data_dir, tmp_path, documents=rows, benchmark=[{"text": benchmark_item}]
    )
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    plans = []
    get_writer = type(docs).write.fget
    monkeypatch.setattr(
        type(docs),
        "write",
        property(lambda df: plans.append(get_physical_plan(df)) or get_writer(df)),
    )
    deduplicated_df = materialize(
        corpus_pipeline.drop_repeated_lines(spark, docs, input_dir)
    )
    assert values(deduplicated_df, "text", "doc_id") == [
        texts[0],
        f"{second_body}\n{question}\n{answer}",
    ]
    assert plans and not re.search("EvalPython|InArrow|InPandas", "".join(plans))


def test_line_deduplication_removes_single_line_boilerplate_but_keeps_headings(
    spark, data_dir, tmp_path
):
    rng = random.Random(2)
    notice = "This site uses cookies to give you a better visit."
    bodies = [f"Introduction\n{make_random_words(rng, 40)}" for _ in range(3)]
    rows = [
        {"doc_id": doc_id, "text": f"{body}\n{notice}"}
        for doc_id, body in enumerate(bodies)
    ]
    input_dir = make_data_dir(data_dir, tmp_path, documents=rows, benchmark=[])
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    docs = corpus_pipeline.drop_repeated_lines(spark, docs, input_dir)
    assert values(docs, "text", "doc_id") == [rows[0]["text"], *bodies[1:]]


def test_encode_tokens_renames_colliding_input_columns(spark, data_dir):
    docs = table(
        spark,
        "text string, ids string, ids_ string, n_tokens int",
        [("a", "mine", "too", 7)],
    )
    [row] = rows_of(corpus_pipeline.encode_tokens(spark, docs, data_dir))
    assert [row[name] for name in ("ids__", "ids_", "n_tokens_", "n_tokens")] == [
        "mine",
        "too",
        7,
        1,
    ]
