import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

from tablewright.llm import queries, queries_sql
from tablewright.llm.fill_in_middle import FillInMiddle
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    collect_checking_colliding_columns,
    with_colliding_columns,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    table,
    values,
)


def reference_fill_in_middle(
    settings: FillInMiddle, doc_id: int | None, text: str
) -> tuple:
    digest = sha256(
        f"{settings.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if (
        not text
        or any(sentinel in text for sentinel in settings.sentinels)
        or draws[2] % 100 >= settings.percent
    ):
        return "plain", None, None, text
    low, high = sorted(draw % (len(text) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        str.__add__, settings.sentinels, (text[:low], text[low:high], text[high:])
    )
    if draws[3] % 100 < settings.spm_percent:
        return "spm", low, high - low, suffix + prefix + middle
    return "psm", low, high - low, prefix + suffix + middle


def test_query_matches_sql(spark, data_dir):
    result = queries.rearrange_for_infilling(spark, data_dir).toArrow()
    assert_matches_sql(result, data_dir, queries_sql.REARRANGE_FOR_INFILLING)


@pytest.mark.parametrize(
    "settings", [FillInMiddle(), FillInMiddle(100, 50, 7, ("«pre»", "§", "<|suffix|>"))]
)
def test_transform_matches_reference_and_round_trips(spark, settings):
    rng = random.Random(0)
    # Short synthetic texts full of partial sentinels, so that split points coincide and fall inside them.
    fragments = [
        "".join(rng.choices("<<>>PSM|é«§🙂", k=rng.randint(0, 9))) for _ in range(3_000)
    ]
    texts = [*EDGE_CASE_TEXTS, *fragments, "twice", "twice", "no id"]
    input_df = with_colliding_columns(
        documents(spark, texts, [*range(-5, len(texts) - 8), 9_000, 9_000, None])
    )
    result = settings.restore(settings.transform(input_df))
    rows = collect_checking_colliding_columns(result)
    assert len(rows) == len(texts) and {row["form"] for row in rows} == {
        "plain",
        "psm",
        "spm",
    }
    for doc_id, text, *transformed, restored in map(dict.values, rows):
        assert (tuple(transformed), restored) == (
            reference_fill_in_middle(settings, doc_id, text or ""),
            text or "",
        )
    assert "Exchange" not in get_physical_plan(result)


def test_restore_returns_null_for_malformed_output(spark):
    cases = [
        ("<P>a<S>c<M>b", "psm", "abc"),
        ("<P>a<S>c<M>b", "spm", None),
        ("<P>a<S>c<M>b", "plain", "<P>a<S>c<M>b"),
        ("<S><P><M>", "spm", ""),
        ("x<P>a<S>c<M>b", "psm", None),
        ("<P>a<S>c<M>b<M>", "psm", None),
        ("<P>a<S>c<M", "psm", None),
        (">", "other", None),
        ("", "psm", None),
        ("a", None, None),
        (None, "plain", None),
    ]
    input_df = table(
        spark,
        "id int, output string, form string",
        ((i, *case[:2]) for i, case in enumerate(cases)),
    )
    assert values(FillInMiddle().restore(input_df), "restored") == [
        text for *_, text in cases
    ]


def test_transform_overwrites_colliding_columns_including_text_col(spark):
    input_df = (
        documents(spark, ["one two three"])
        .toDF("doc_id", "form")
        .withColumn("output", lit(0))
    )
    result = FillInMiddle().transform(input_df, text_col="form")
    expected = reference_fill_in_middle(FillInMiddle(), 0, "one two three")
    assert_rows_equal(
        result.select("form", "prefix_chars", "middle_chars", "output"), [expected]
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_input_and_null_or_empty_text(spark, texts):
    result = FillInMiddle().restore(FillInMiddle().transform(documents(spark, texts)))
    assert_rows_equal(
        result.select("form", "output", "restored"), [("plain", "", "")] * len(texts)
    )


@pytest.mark.parametrize(
    "sentinels", [("a", "a", "b"), ("ab", "bc", "d"), ("aa", "b", "c"), ("", "b", "c")]
)
def test_rejects_overlapping_sentinels(sentinels):
    with pytest.raises(ValueError, match="ambiguous"):
        FillInMiddle(sentinels=sentinels)
