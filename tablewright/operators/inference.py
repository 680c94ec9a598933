"""Batch inference with a caller-supplied model.

The model only maps token IDs to raw scores. Exploding, normalizing, ranking and grouping are Spark
expressions. ``key`` names the columns that identify an input row. Every window and group is scoped to
one input row, so its size is independent of the table size.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_prepend,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    exp,
    explode,
    get,
    lag,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tablewright.functions.columns import ColumnNames, as_list, quoted_col, columns
from tablewright.functions.logits import (
    argmax,
    cross_entropy,
    dot,
    label_name,
    softmax,
    top_probability,
)
from tablewright.functions.text import strip_prefix
from tablewright.functions.tokens import CONTINUATION_PREFIX, MASK, join_wordpieces
from tablewright.models.chaining import (
    prepared_by,
    make_routing_model,
    with_input_metadata,
)
from tablewright.models.model import Model
from tablewright.models.tokenizing import BatchTokenizer, Tokenizer
from tablewright.operators.tokenization import (
    MODEL_MAX_LENGTH,
    make_input_encoder_factory,
    input_ids,
)
from tablewright.runtime import get_shuffle_partitions

OUTSIDE_TAG = "O"
# The output (one logit per token and tag) is roughly 50 times the size of the input text.
TAGGED_BYTES_PER_CALL = 128 << 10


def predict(df: DataFrame, model: Model, *input_cols: str) -> DataFrame:
    """Add a classifier's ``logits``, ``probabilities``, ``predicted_no`` and ``predicted_name``."""
    return _with_prediction(df, model(*input_cols), model.labels)


def _with_prediction(
    df: DataFrame, model_output: Column, labels: Sequence[str]
) -> DataFrame:
    logits = col("logits")
    return (
        df.withColumn("logits", model_output)
        .withColumns({"probabilities": softmax(logits), "predicted_no": argmax(logits)})
        .withColumn("predicted_name", label_name(col("predicted_no"), labels))
    )


def predict_top_label(
    df: DataFrame,
    input_col: str,
    models: Model | Mapping[str, Model],
    route_by: str = "task",
) -> DataFrame:
    """Add the most probable ``label_name`` and its ``score``.

    With multiple models, each row is routed to the model named in its ``route_by`` column, in a single pass.
    """
    if isinstance(models, Model):
        classifiers, route_index = [models], lit(0)
    else:
        classifiers = list(models.values())
        route_index = coalesce(
            *(when(quoted_col(route_by) == route, i) for i, route in enumerate(models))
        )
    outputs = make_routing_model(classifiers)(
        when(route_index.isNotNull(), quoted_col(input_col)), route_index
    )
    logit_cols = [col(f"_outputs.logits{i}") for i in range(len(classifiers))]
    labels = [
        label_name(argmax(logits), model.labels)
        for logits, model in zip(logit_cols, classifiers, strict=True)
    ]
    results = {
        "label_name": coalesce(*labels),
        "score": top_probability(coalesce(*logit_cols)),
    }
    return df.withColumn("_outputs", outputs).withColumns(results).drop("_outputs")


def classify(
    df: DataFrame,
    text_col: str,
    tokenizer: Tokenizer,
    models: Model | Mapping[str, Model],
    route_by: str = "task",
    max_length: int | None = MODEL_MAX_LENGTH,
) -> DataFrame:
    """Tokenize each text and classify it with ``predict_top_label``."""
    if not isinstance(tokenizer, BatchTokenizer):
        encoded_df = df.withColumn("_ids", input_ids(text_col, tokenizer, max_length))
        return predict_top_label(encoded_df, "_ids", models, route_by).drop("_ids")
    with_tokenizer = partial(
        prepared_by, make_input_encoder_factory(tokenizer, max_length)
    )
    if isinstance(models, Model):
        return predict_top_label(df, text_col, with_tokenizer(models))
    return predict_top_label(
        df,
        text_col,
        {route: with_tokenizer(model) for route, model in models.items()},
        route_by,
    )


def score_labels(
    df: DataFrame,
    text_col: str,
    tokenizer: Tokenizer,
    model: Model,
    max_length: int | None = MODEL_MAX_LENGTH,
) -> DataFrame:
    """Return one row per text and label: ``label_name``, ``n_tokens``, ``logit``, ``probability`` and ``is_top``."""
    model_with_token_count = with_input_metadata(model, pc.list_value_length, "int")
    if isinstance(tokenizer, BatchTokenizer):
        result = prepared_by(
            make_input_encoder_factory(tokenizer, max_length), model_with_token_count
        )(text_col)
    else:
        result = model_with_token_count(input_ids(text_col, tokenizer, max_length))
    scored_df = _with_prediction(
        df.withColumn("_result", result), col("_result.output"), model.labels
    )
    per_label_df = scored_df.select(
        "*",
        col("_result.input").alias("n_tokens"),
        posexplode("logits").alias("_label_no", "logit"),
    )
    return per_label_df.select(
        *columns(df.columns),
        label_name(col("_label_no"), model.labels).alias("label_name"),
        "n_tokens",
        "logit",
        get("probabilities", "_label_no").alias("probability"),
        (col("_label_no") == col("predicted_no")).alias("is_top"),
    )


def embed(
    df: DataFrame,
    text_col: str,
    tokenizer: Tokenizer,
    model: Model,
    max_length: int | None = MODEL_MAX_LENGTH,
) -> DataFrame:
    """Add a column for each field of the model's output struct, such as hidden states and a pooled vector."""
    features_df = df.withColumn(
        "_features", model(input_ids(text_col, tokenizer, max_length))
    )
    return features_df.select(*columns(df.columns), "_features.*")


def classify_zero_shot(
    df: DataFrame,
    key: ColumnNames,
    text_col: str,
    candidates: Column,
    tokenizer: Tokenizer,
    encoder: Model,
) -> DataFrame:
    """Rank each row's candidate labels by the dot product of the label and text embeddings.

    Returns ``key``, ``candidate_no``, ``label_name``, ``score`` (a softmax over the row's candidates) and
    ``rank_no``. Each text is encoded once regardless of the number of candidates, and no shuffle is needed.
    """
    keys = columns(as_list(key))
    logits = col("_logits")
    embeddings = encoder.over_lists(
        tokenizer.ids_of_each(array_prepend("_labels", quoted_col(text_col)))
    )
    similarities = transform("_vectors", lambda vector: dot(col("_vectors")[0], vector))
    ranked_indices = sort_array(
        transform(logits, lambda logit, i: struct(-logit, i.alias("no")))
    )["no"]
    return (
        df.withColumn("_labels", candidates)
        .filter(size("_labels") > 0)
        .select(*keys, "_labels", embeddings.alias("_vectors"))
        .withColumn("_logits", F.slice(similarities, 2, size("_labels")))
        .withColumn("_scores", softmax(logits))
        .select(
            *keys,
            "_labels",
            "_scores",
            posexplode(ranked_indices).alias("_place", "candidate_no"),
        )
        .select(
            *keys,
            "candidate_no",
            get("_labels", "candidate_no").alias("label_name"),
            get("_scores", "candidate_no").alias("score"),
            (col("_place") + 1).alias("rank_no"),
        )
    )


def fill_mask(
    df: DataFrame,
    key: ColumnNames,
    text_col: str,
    top_k: Column,
    tokenizer: Tokenizer,
    model: Model,
) -> DataFrame:
    """Predict the ``top_k`` most probable tokens for every ``[MASK]`` in each text, without truncation.

    Returns ``key``, ``mask_no``, ``rank_no``, ``token_id``, ``token``, ``score`` and ``filled_text``, which is
    the original text with only that mask replaced.
    """
    keys = columns(as_list(key))
    mask_no = col("mask_no")
    segments = col("_around")
    filled_text = concat(
        array_join(F.slice(segments, 1, mask_no + 1), MASK),
        strip_prefix(col("_best.token"), CONTINUATION_PREFIX, "literal"),
        array_join(F.slice(segments, mask_no + 2, size(segments)), MASK),
    )
    return (
        df.filter(quoted_col(text_col).contains(MASK) & (top_k >= 1))
        .withColumn(
            "_shortlists", model(input_ids(text_col, tokenizer, max_length=None), top_k)
        )
        .withColumn("_around", split(quoted_col(text_col), re.escape(MASK), -1))
        .select(
            *keys, segments, posexplode("_shortlists").alias("mask_no", "_shortlist")
        )
        .select(
            *keys, segments, mask_no, posexplode("_shortlist").alias("_place", "_best")
        )
        .withColumns({"rank_no": col("_place") + 1, "filled_text": filled_text})
        .select(*keys, mask_no, "rank_no", "_best.*", "filled_text")
    )


def extract_entities(
    df: DataFrame,
    key: ColumnNames,
    text_col: str,
    grouped: Column,
    tokenizer: Tokenizer,
    model: Model,
) -> DataFrame:
    """Run named entity recognition on each text without truncation, dropping tokens tagged ``O``.

    Returns ``key``, ``first_token``, ``last_token``, ``entity``, ``word`` and ``score``. Where ``grouped`` is
    true, adjacent tokens of the same type are merged and their scores averaged. A ``B-`` tag starts a new entity.
    """
    keys = columns(as_list(key))
    position = col("position")
    tag = col("tag")
    logits = col("_at.logits")
    entity = when(col("grouped"), regexp_replace(tag, "^[BI]-", "")).otherwise(tag)
    model_with_ids = with_input_metadata(model, lambda ids: ids, "array<long>")
    if isinstance(tokenizer, BatchTokenizer):
        result = replace(
            prepared_by(tokenizer.encoder(), model_with_ids),
            max_bytes=TAGGED_BYTES_PER_CALL,
        )(text_col)
    else:
        result = model_with_ids(tokenizer.ids(quoted_col(text_col)))
    tagged_df = (
        df.withColumns({"grouped": coalesce(grouped, lit(False)), "_result": result})
        .withColumns(
            {
                "token": tokenizer.tokens(col("_result.input")),
                "logits": col("_result.output"),
            }
        )
        .select(
            *keys,
            "grouped",
            posexplode(arrays_zip("token", "logits")).alias("position", "_at"),
        )
        .withColumn("tag", label_name(argmax(logits), model.labels))
        .filter(tag != OUTSIDE_TAG)
        .select(
            *keys,
            position,
            "_at.token",
            top_probability(logits).alias("score"),
            entity.alias("entity"),
            (col("grouped") & ~tag.startswith("B-")).alias("may_continue"),
        )
    )
    window = Window.partitionBy(*keys).orderBy(position)
    is_adjacent = lag(position).over(window) == position - 1
    is_continuation = (
        col("may_continue")
        & is_adjacent
        & (lag("entity").over(window) == col("entity"))
    )
    return (
        tagged_df.withColumn(
            "opens_at", when(is_continuation, None).otherwise(position)
        )
        .withColumn("first_token", F.max("opens_at").over(window))
        .groupBy(*keys, "first_token", "entity")
        .agg(
            F.max(position).alias("last_token"),
            join_wordpieces(
                sort_array(collect_list(struct(position, "token")))["token"]
            ).alias("word"),
            avg("score").alias("score"),
        )
        .select(*keys, "first_token", "last_token", "entity", "word", "score")
    )


def answer(
    df: DataFrame,
    key: ColumnNames,
    question_col: str,
    passage_col: str,
    tokenizer: Tokenizer,
    model: Model,
    max_answer_tokens: int = 15,
) -> DataFrame:
    """Extract the span of each untruncated passage that maximizes the product of start and end probability.

    Returns ``key``, ``start_token``, ``end_token``, ``answer`` and ``score`` for rows in which both texts
    have tokens. Ties go to the earliest span. Each start is paired only with its best end, which avoids
    enumerating all spans.
    """
    keys = columns(as_list(key))
    start = col("start_token")
    end = col("end_token")
    start_logits = col("_logits.starts")
    end_logits = col("_logits.ends")

    def slice_end_logits(position: Column) -> Column:
        return F.slice(end_logits, position + 1, max_answer_tokens)

    return (
        df.withColumns(
            {
                "_asked": tokenizer.ids(quoted_col(question_col)),
                "_read": tokenizer.ids(quoted_col(passage_col)),
            }
        )
        .select(*keys, "_asked", "_read")
        .filter((size("_asked") > 0) & (size("_read") > 0))
        .withColumn("_logits", model("_asked", "_read"))
        .withColumn(
            "_totals",
            transform(
                start_logits, lambda logit, i: logit + array_max(slice_end_logits(i))
            ),
        )
        .withColumn("start_token", argmax(col("_totals")))
        .withColumn("end_token", start + argmax(slice_end_logits(start)))
        .select(
            *keys,
            start,
            end,
            tokenizer.text(F.slice("_read", start + 1, end - start + 1)).alias(
                "answer"
            ),
            exp(
                -cross_entropy(start_logits, start) - cross_entropy(end_logits, end)
            ).alias("score"),
        )
    )


def generate(
    df: DataFrame,
    key: ColumnNames,
    text_col: str,
    n_sequences: Column,
    length_bounds: Sequence[Column],
    tokenizer: Tokenizer,
    model: Model,
) -> DataFrame:
    """Generate ``n_sequences`` continuations of each prompt that has tokens, within (min, max) ``length_bounds``.

    Returns ``key``, ``sequence_no`` (1-based), ``token_ids`` and ``generated_text``. Generation is expensive
    relative to the input size, so the sequences are first repartitioned to balance the load across tasks.
    """
    keys, (min_length, max_length) = columns(as_list(key)), length_bounds
    return (
        df.filter(n_sequences >= 1)
        .withColumn("_ids", tokenizer.ids(quoted_col(text_col)))
        .filter(size("_ids") > 0)
        .withColumn("sequence_no", explode(sequence(lit(1), n_sequences)))
        .repartition(get_shuffle_partitions(df.sparkSession), *keys, "sequence_no")
        .select(
            *keys,
            "sequence_no",
            model("_ids", "sequence_no", min_length, max_length).alias("token_ids"),
        )
        .withColumn("generated_text", tokenizer.text(col("token_ids")))
    )
