"""Check the scoring jobs against reference implementations that apply the stored models row by row."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tablewright.models.catalog import ModelCatalog
from tablewright.models.model import Model
from tablewright.plans.tasks import TASKS, TaskRunner
from tablewright.queries import scoring, streams
from tablewright.queries.datasets import load
from tests import plain
from tests.support import assert_rows_equal, rows_of, read_table_rows

QUERIES = [
    scoring.classify_prompts,
    streams.stream_classify_requests,
    scoring.extract_features,
    scoring.zero_shot_classify,
    scoring.fill_mask_top_k,
    scoring.tag_entities,
    scoring.answer_questions,
    scoring.generate_text,
    scoring.classify_media,
    scoring.score_images,
    scoring.score_with_saved_model,
    scoring.run_task_requests,
]
GENERATION_TASKS = ("text-generation", "summarization", "translation")
TEXT_LAYERS = {"sentiment-analysis": "sentiment", "text-classification": "topic"}
MEDIA_LAYERS = {"image-classification": "picture", "audio-classification": "sound"}


def load_payloads(data_dir: str) -> dict[str, bytes]:
    return {
        file["media_path"]: file["payload"]
        for file in read_table_rows(data_dir, "media_files")
        if file["payload"]
    }


def has_valid_lengths(settings: dict) -> bool:
    num_sequences, min_length, max_length = (
        settings.get(name) for name in ("num_sequences", "min_length", "max_length")
    )
    return (
        None not in (num_sequences, min_length, max_length)
        and num_sequences >= 1
        and 1 <= min_length <= max_length
    )


def test_classifies_prompts_in_batch_and_streaming(results, any_dir, stored_model):
    expected, daily_scores = [], {}
    for row in plain.prompts(any_dir, *TEXT_LAYERS):
        label, score = stored_model.best(
            TEXT_LAYERS[row["task"]],
            stored_model.mean(stored_model.encode(row["prompt"])),
        )
        expected.append((row["request_id"], row["task"], label, score))
        daily_scores.setdefault((row["sent_at"].date(), row["task"], label), []).append(
            score
        )
    assert_rows_equal(results[scoring.classify_prompts], expected)
    summary = [
        (*group, len(scores), np.mean(scores)) for group, scores in daily_scores.items()
    ]
    assert_rows_equal(results[streams.stream_classify_requests], summary)


def test_hidden_states_include_adjacent_token_embeddings(
    results, any_dir, stored_model
):
    expected = []
    for row in plain.prompts(any_dir, "feature-extraction"):
        tokens = stored_model.encode(row["prompt"])
        hidden = [
            stored_model.embedding[token]
            + stored_model.total(
                tokens[max(pos - 1, 0) : pos] + tokens[pos + 1 : pos + 2]
            )
            / 2
            for pos, token in enumerate(tokens)
        ]
        pooled = np.tanh(stored_model.layer("pooler", hidden[0]))
        expected.append((row["request_id"], np.array(hidden).tolist(), pooled.tolist()))
    assert_rows_equal(results[scoring.extract_features], expected)


def test_zero_shot_ranks_candidate_labels(results, any_dir, stored_model):
    expected = []
    for row in plain.prompts(any_dir, "zero-shot-classification"):
        if row["candidate_labels"] is not None:
            labels = row["candidate_labels"].split(", ")
            prompt_vector, *label_vectors = (
                stored_model.mean(stored_model.tokenize(text))
                for text in [row["prompt"], *labels]
            )
            logits = np.array([prompt_vector @ vector for vector in label_vectors])
            for rank, i in enumerate(
                np.argsort(-logits, kind="stable").tolist(), start=1
            ):
                expected.append(
                    (row["request_id"], i, labels[i], plain.softmax(logits)[i], rank)
                )
    assert_rows_equal(results[scoring.zero_shot_classify], expected)


def test_fill_mask_returns_top_k_tokens_per_mask(results, any_dir, stored_model):
    expected = []
    for row in plain.prompts(any_dir, "fill-mask"):
        tokens, prompt, top_k = (
            stored_model.encode(row["prompt"], None),
            row["prompt"],
            row["settings"].get("top_k"),
        )
        mask_offsets = [
            pos for pos in range(len(prompt)) if prompt.startswith("[MASK]", pos)
        ]
        for mask_idx, pos in enumerate(
            pos for pos, token in enumerate(tokens) if token == "[MASK]"
        ):
            logits = stored_model.all_embeddings @ stored_model.total(
                [tokens[pos - 1], tokens[pos + 1]]
            )
            top_indices = np.argsort(-logits, kind="stable")[
                : 5 if top_k is None else max(top_k, 0)
            ]
            for rank, i in enumerate(top_indices, start=1):
                token = stored_model.all_tokens[i]
                filled = (
                    prompt[: mask_offsets[mask_idx]]
                    + token.removeprefix("##")
                    + prompt[mask_offsets[mask_idx] + 6 :]
                )
                score = plain.softmax(logits)[i]
                expected.append(
                    (
                        row["request_id"],
                        mask_idx,
                        rank,
                        stored_model.id[token],
                        token,
                        score,
                        filled,
                    )
                )
    assert_rows_equal(results[scoring.fill_mask_top_k], expected)


def test_tags_entities_with_optional_grouping(results, any_dir, stored_model):
    expected = []
    for row in plain.prompts(any_dir, "ner"):
        tokens, is_grouped, spans = (
            stored_model.tokenize(row["prompt"]),
            row["settings"].get("grouped"),
            [],
        )
        tags = [
            stored_model.best("entity", stored_model.embedding[token])
            for token in tokens
        ]
        for pos, (tag, _) in enumerate(tags):
            if (
                is_grouped
                and tag.startswith("I-")
                and spans
                and spans[-1][1:] == [pos - 1, tag[2:]]
            ):
                spans[-1][1] = pos
            elif tag != "O":
                spans.append([pos, pos, tag[2:] if is_grouped else tag])
        for first, last, entity in spans:
            score = np.mean([score for _, score in tags[first : last + 1]])
            expected.append(
                (
                    row["request_id"],
                    first,
                    last,
                    entity,
                    plain.detokenize(tokens[first : last + 1]),
                    score,
                )
            )
    assert_rows_equal(results[scoring.tag_entities], expected)


def test_answer_is_highest_scoring_span(results, any_dir, stored_model):
    expected = []
    for row in plain.requests(any_dir, "question-answering"):
        question, passage = (
            stored_model.tokenize(row[name] or "") for name in ("question", "passage")
        )
        if question and passage:
            question_vector = stored_model.mean(question)
            logits = np.array(
                [
                    stored_model.layer(
                        "span", stored_model.embedding[token] * question_vector
                    )
                    for token in passage
                ]
            )
            start_probs, end_probs = plain.softmax(logits[:, 0]), plain.softmax(
                logits[:, 1]
            )
            spans = [
                (start, end)
                for start in range(len(passage))
                for end in range(start, min(start + 15, len(passage)))
            ]
            neg_score, start, end = min(
                (-start_probs[start] * end_probs[end], start, end)
                for start, end in spans
            )
            expected.append(
                (
                    row["request_id"],
                    start,
                    end,
                    plain.detokenize(passage[start : end + 1]),
                    -neg_score,
                )
            )
    assert_rows_equal(results[scoring.answer_questions], expected)


def test_generates_text_autoregressively(results, any_dir, stored_model):
    def generate_sequence(
        prompt: list[str], sequence_no: int, settings: dict
    ) -> list[str]:
        generated = []
        while len(generated) < settings["max_length"]:
            scores = stored_model.all_embeddings @ stored_model.layer(
                "next_token", stored_model.total((prompt + generated)[-4:])
            )
            suppressed = {*generated, *plain.SPECIAL_TOKENS} - (
                {"[SEP]"} if len(generated) >= settings["min_length"] else set()
            )
            ranked = [
                stored_model.all_tokens[i]
                for i in np.argsort(-scores, kind="stable").tolist()
            ]
            token = [token for token in ranked if token not in suppressed][
                0 if generated else sequence_no - 1
            ]
            if token == "[SEP]":
                break
            generated.append(token)
        return generated

    expected = []
    for row in plain.prompts(any_dir, *GENERATION_TASKS):
        if has_valid_lengths(row["settings"]) and (
            prompt := stored_model.tokenize(row["prompt"])
        ):
            for sequence_no in range(1, row["settings"]["num_sequences"] + 1):
                tokens = generate_sequence(prompt, sequence_no, row["settings"])
                expected.append(
                    (
                        row["request_id"],
                        sequence_no,
                        stored_model.ids(tokens),
                        plain.detokenize(tokens),
                    )
                )
    assert_rows_equal(results[scoring.generate_text], expected)


def test_classifies_media_by_byte_histogram(results, any_dir, stored_model):
    expected, payloads = [], load_payloads(any_dir)
    for row in plain.requests(any_dir, *MEDIA_LAYERS):
        result = (None, None)
        if payload := payloads.get(row["media_path"]):
            histogram = np.bincount(
                [byte // 16 for byte in payload], minlength=16
            ) / len(payload)
            result = stored_model.best(MEDIA_LAYERS[row["task"]], histogram)
        expected.append((row["request_id"], row["task"], row["media_path"], *result))
    assert_rows_equal(results[scoring.classify_media], expected)


def test_image_scores_match_reference_forward_pass(results, any_dir, stored_model):
    def conv_block(channels: np.ndarray, layer: str) -> np.ndarray:
        out_size, feature_maps = channels.shape[1] - 4, []
        for unit in stored_model.units[layer]:
            kernel_weights = np.ndenumerate(unit["weights"].reshape(-1, 5, 5))
            feature_maps.append(
                unit["bias"]
                + sum(
                    weight * channels[c, y : y + out_size, x : x + out_size]
                    for (c, y, x), weight in kernel_weights
                )
            )
        activations = np.maximum(feature_maps, 0)
        return np.max(
            [activations[:, y::2, x::2] for y in (0, 1) for x in (0, 1)], axis=0
        )

    class_names = [
        "plane",
        "car",
        "bird",
        "cat",
        "deer",
        "dog",
        "frog",
        "horse",
        "ship",
        "truck",
    ]
    expected = []
    for image in plain.load_valid_images(any_dir):
        normalized = (
            np.reshape(image["pixels"], (32, 32, 3)) / 255 - [0.4914, 0.4822, 0.4465]
        ) / [0.2470, 0.2435, 0.2616]
        vector = conv_block(
            conv_block(np.moveaxis(normalized, 2, 0), "conv1"), "conv2"
        ).ravel()
        for layer in ("fc1", "fc2"):
            vector = np.maximum(stored_model.layer(layer, vector), 0)
        probabilities = plain.softmax(stored_model.layer("fc3", vector))
        predicted = int(probabilities.argmax())
        expected.append(
            (
                image["image_id"],
                probabilities.tolist(),
                predicted,
                class_names[predicted],
            )
        )
    assert_rows_equal(results[scoring.score_images], expected)


def test_truncated_prompts_are_scored_and_reported(
    spark, any_dir, stored_model, folder
):
    expected = []
    rows = plain.prompts(any_dir, "sentiment-analysis")
    for row in rows:
        tokens = stored_model.encode(row["prompt"][:1000], 126)
        logits = stored_model.layer("sentiment", stored_model.mean(tokens))
        for label, logit, probability in zip(
            stored_model.labels("sentiment"), logits, plain.softmax(logits), strict=True
        ):
            expected.append((row["request_id"], label, len(tokens), logit, probability))
    assert_rows_equal(
        scoring.score_prompts_and_save_model(spark, any_dir, f"{folder}/new"), expected
    )
    truncated = [
        (row["request_id"], len(row["prompt"]))
        for row in rows
        if len(row["prompt"]) > 1000
    ]
    assert_rows_equal(
        spark.read.parquet(f"{folder}/new/reports/cut_prompts"), truncated
    )


def test_scores_documents_with_saved_model(results, any_dir, stored_model):
    expected = []
    for row in read_table_rows(any_dir, "documents"):
        if row["text"] is not None:
            logits = stored_model.layer(
                "topic", stored_model.mean(stored_model.encode(row["text"]))
            )
            for i, label in enumerate(stored_model.labels("topic")):
                expected.append(
                    (
                        row["doc_id"],
                        label,
                        logits[i],
                        plain.softmax(logits)[i],
                        i == int(logits.argmax()),
                    )
                )
    assert_rows_equal(results[scoring.score_with_saved_model], expected)


def expected_modality_and_status(
    row: dict, payloads: dict[str, bytes]
) -> tuple[str | None, str]:
    text_tasks = (
        *GENERATION_TASKS,
        *TEXT_LAYERS,
        "zero-shot-classification",
        "feature-extraction",
        "ner",
        "fill-mask",
        "question-answering",
    )
    modalities = {
        **dict.fromkeys(text_tasks, "Text"),
        **dict.fromkeys(
            ("image-to-text", "image-classification", "object-detection"), "Image"
        ),
        **dict.fromkeys(
            ("automatic-speech-recognition", "audio-classification", "text-to-speech"),
            "Audio",
        ),
        "image-text-to-text": "Multimodal",
    }
    task = row["task"]
    top_k = row["settings"].get("top_k")
    required_inputs = {
        "question-answering": ["question", "passage"],
        "zero-shot-classification": ["prompt", "candidate_labels"],
        "text-to-speech": ["prompt"],
        "image-text-to-text": ["prompt", "media_path"],
    }.get(task, ["prompt" if task in text_tasks else "media_path"])
    checks = {
        "unknown_task": task not in modalities,
        "missing_input": not all(row[name] for name in required_inputs),
        "missing_media": "media_path" in required_inputs
        and row["media_path"] not in payloads,
        "no_mask": task == "fill-mask" and "[MASK]" not in (row["prompt"] or ""),
        "bad_settings": (task == "fill-mask" and top_k is not None and top_k < 1)
        or (task in GENERATION_TASKS and not has_valid_lengths(row["settings"])),
    }
    return modalities.get(task), next(
        (status for status, applies in checks.items() if applies), "ready"
    )


def test_requests_are_validated_and_routed(results, any_dir):
    payloads = load_payloads(any_dir)
    expected = [
        (row["request_id"], row["task"], *expected_modality_and_status(row, payloads))
        for row in plain.requests(any_dir)
    ]
    assert_rows_equal(results[scoring.run_task_requests], expected)


def test_rerun_does_not_duplicate_results(spark, awkward_dir, folder):
    scoring.run_task_requests(spark, awkward_dir, folder)
    ready = scoring.run_task_requests(spark, awkward_dir, folder).filter(
        "status = 'ready'"
    )
    assert len(list(Path(folder, "results").iterdir())) == 12
    queries_by_task = {
        "ner": scoring.tag_entities,
        "translation": scoring.generate_text,
        "audio-classification": scoring.classify_media,
    }
    for task, query in queries_by_task.items():
        ids = {row["request_id"] for row in rows_of(ready) if row["task"] == task}
        expected = [
            row
            for row in rows_of(query(spark, awkward_dir))
            if row["request_id"] in ids
        ]
        assert expected
        assert_rows_equal(spark.read.parquet(f"{folder}/results/{task}"), expected)


def test_custom_media_models_score_every_ready_request(spark, data_dir):
    def make_stub_model(predict_fn, return_type: str) -> Model:
        """Build a stub model whose output identifies the inputs it received."""
        return Model(
            lambda: lambda *inputs: pa.array(
                map(predict_fn, *(x.tolist() for x in inputs))
            ),
            return_type,
        )

    custom_models = {
        "object-detection": make_stub_model(
            lambda data: [{"n": len(data)}, {"n": data[0]}], "array<struct<n: long>>"
        ),
        "image-text-to-text": make_stub_model(
            lambda data, prompt: f"{len(data)} {prompt}", "string"
        ),
        "automatic-speech-recognition": make_stub_model(
            lambda data: data[-4:].hex(), "string"
        ),
        "text-to-speech": make_stub_model(str.encode, "binary"),
    }
    requests, media = (
        load(spark, data_dir, name) for name in ("task_requests", "media_files")
    )
    runner = TaskRunner(requests, ModelCatalog(spark, data_dir, custom_models), media)
    payloads = load_payloads(data_dir)
    reference_fns = {
        "object-detection": lambda data, _: [len(data), data[0]] if data else [None],
        "image-text-to-text": lambda data, prompt: [data and f"{len(data)} {prompt}"],
        "automatic-speech-recognition": lambda data, _: [data and data[-4:].hex()],
        "text-to-speech": lambda _, prompt: [
            None if prompt is None else prompt.encode()
        ],
    }
    for task, reference_fn in reference_fns.items():
        result = TASKS[task].score(runner, task)
        expected = [
            (row["request_id"], value)
            for row in plain.requests(data_dir, task)
            for value in reference_fn(payloads.get(row["media_path"]), row["prompt"])
        ]
        assert_rows_equal(result.select("request_id", result.columns[-1]), expected)
        with pytest.raises(LookupError, match="no stored model"):
            ModelCatalog(spark, data_dir)[task]
