"""Supported inference tasks, with their required fields and scoring methods.

A request has ``request_id`` and ``task`` and, depending on the task, ``prompt``, ``question``, ``passage``,
``candidate_labels``, ``media_path`` and ``settings``. Rows with the same ``request_id`` are duplicates.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    posexplode_outer,
    split,
    trim,
)

from tablewright.models.catalog import GENERATION_TASKS, ModelCatalog
from tablewright.models.model import Model
from tablewright.models.tokenizing import Tokenizer
from tablewright.operators import inference, media

REQUEST_KEY = "request_id"
DEFAULT_TOP_K = 5
LABEL_SEPARATOR = ", "
TEXT_CLASSIFICATION_TASKS = ("sentiment-analysis", "text-classification")
MEDIA_CLASSIFICATION_TASKS = ("image-classification", "audio-classification")


def with_trimmed_task(requests: DataFrame) -> DataFrame:
    return requests.withColumn("task", trim("task"))


def has_valid_lengths() -> Column:
    """Check that a generation request has ``num_sequences >= 1`` and ``1 <= min_length <= max_length``."""
    is_valid = expr(
        "settings.num_sequences >= 1 AND settings.min_length BETWEEN 1 AND settings.max_length"
    )
    return coalesce(is_valid, lit(False))


@dataclass(frozen=True)
class TaskRunner:
    """Scores a request log, with one method per task type. ``files`` contains ``media_path`` and ``payload``.

    If the log is already deduplicated, set ``has_copies`` to False to skip the deduplication shuffle.
    """

    requests: DataFrame
    models: ModelCatalog
    files: DataFrame | None = None
    has_copies: bool = True

    def prompts(self, *tasks: str) -> DataFrame:
        return self._of(*tasks).filter(col("prompt").isNotNull())

    def classify_prompts(self, *tasks: str) -> DataFrame:
        models = {task: self.models[task] for task in tasks}
        scored = inference.classify(
            self.prompts(*tasks), "prompt", self.models.tokenizer, models
        )
        return scored.select(REQUEST_KEY, "task", "label_name", "score")

    def extract_features(self, task: str) -> DataFrame:
        prompts = self.prompts(task).select(REQUEST_KEY, "prompt")
        return inference.embed(prompts, "prompt", *self._text_model(task)).drop(
            "prompt"
        )

    def rank_labels(self, task: str) -> DataFrame:
        candidates = split("candidate_labels", LABEL_SEPARATOR, -1)
        return inference.classify_zero_shot(
            self.prompts(task),
            REQUEST_KEY,
            "prompt",
            candidates,
            *self._text_model(task)
        )

    def fill_masks(self, task: str) -> DataFrame:
        top_k = coalesce("settings.top_k", lit(DEFAULT_TOP_K))
        return inference.fill_mask(
            self.prompts(task), REQUEST_KEY, "prompt", top_k, *self._text_model(task)
        )

    def tag_entities(self, task: str) -> DataFrame:
        grouped = col("settings.grouped")
        return inference.extract_entities(
            self.prompts(task), REQUEST_KEY, "prompt", grouped, *self._text_model(task)
        )

    def answer_questions(self, task: str) -> DataFrame:
        return inference.answer(
            self._of(task), REQUEST_KEY, "question", "passage", *self._text_model(task)
        )

    def generate_text(self, *tasks: str) -> DataFrame:
        num_sequences = col("settings.num_sequences")
        length_bounds = col("settings.min_length"), col("settings.max_length")

        def score(model: Model, model_tasks: list[str]) -> DataFrame:
            prompts = self.prompts(*model_tasks).filter(has_valid_lengths())
            return inference.generate(
                prompts,
                REQUEST_KEY,
                "prompt",
                num_sequences,
                length_bounds,
                self.models.tokenizer,
                model,
            )

        return self._per_model(tasks, score)

    def classify_media(self, *tasks: str) -> DataFrame:
        requests = self._of(*tasks).select(REQUEST_KEY, "task", media.MEDIA_PATH_COLUMN)
        return media.classify_media(
            requests,
            self.files,
            REQUEST_KEY,
            {task: self.models[task] for task in tasks},
        )

    def detect_objects(self, task: str) -> DataFrame:
        """Return one row per bounding box, or one row with a null ``box_no`` if a request has no detections."""
        detections = self._score_files(task, "boxes")
        boxes = detections.select(
            REQUEST_KEY,
            media.MEDIA_PATH_COLUMN,
            posexplode_outer("boxes").alias("box_no", "box"),
        )
        return boxes.select(REQUEST_KEY, media.MEDIA_PATH_COLUMN, "box_no", "box.*")

    def caption_images(self, *tasks: str) -> DataFrame:
        def score(model: Model, model_tasks: list[str]) -> DataFrame:
            requests = self._of(*model_tasks).select(
                REQUEST_KEY, "task", media.MEDIA_PATH_COLUMN, "prompt"
            )
            return media.score_media(
                requests,
                self.files,
                REQUEST_KEY,
                model,
                "generated_text",
                also="prompt",
            )

        return self._per_model(tasks, score).drop("prompt")

    def transcribe_speech(self, task: str) -> DataFrame:
        return self._score_files(task, "transcript")

    def synthesize_speech(self, task: str) -> DataFrame:
        return self._of(task).select(
            REQUEST_KEY, self.models[task]("prompt").alias("payload")
        )

    def _of(self, *tasks: str) -> DataFrame:
        requests = with_trimmed_task(self.requests).filter(col("task").isin(*tasks))
        return requests.dropDuplicates([REQUEST_KEY]) if self.has_copies else requests

    def _text_model(self, task: str) -> tuple[Tokenizer, Model]:
        return self.models.tokenizer, self.models[task]

    def _score_files(self, task: str, out: str) -> DataFrame:
        requests = self._of(task).select(REQUEST_KEY, media.MEDIA_PATH_COLUMN)
        return media.score_media(
            requests, self.files, REQUEST_KEY, self.models[task], out
        )

    def _per_model(
        self, tasks: Sequence[str], score_fn: Callable[[Model, list[str]], DataFrame]
    ) -> DataFrame:
        """Group tasks by model, score each group in one pass, and union the results."""
        tasks_by_model: dict[Model, list[str]] = {}
        for task in tasks:
            tasks_by_model.setdefault(self.models[task], []).append(task)
        return reduce(DataFrame.unionByName, starmap(score_fn, tasks_by_model.items()))


@dataclass(frozen=True)
class Task:
    modality: str
    needs: tuple[str, ...]
    score: Callable[[TaskRunner, str], DataFrame]


TASKS = {
    **dict.fromkeys(
        GENERATION_TASKS, Task("Text", ("prompt",), TaskRunner.generate_text)
    ),
    **dict.fromkeys(
        TEXT_CLASSIFICATION_TASKS,
        Task("Text", ("prompt",), TaskRunner.classify_prompts),
    ),
    "zero-shot-classification": Task(
        "Text", ("prompt", "candidate_labels"), TaskRunner.rank_labels
    ),
    "feature-extraction": Task("Text", ("prompt",), TaskRunner.extract_features),
    "ner": Task("Text", ("prompt",), TaskRunner.tag_entities),
    "fill-mask": Task("Text", ("prompt",), TaskRunner.fill_masks),
    "question-answering": Task(
        "Text", ("question", "passage"), TaskRunner.answer_questions
    ),
    "image-to-text": Task("Image", ("media_path",), TaskRunner.caption_images),
    "image-classification": Task("Image", ("media_path",), TaskRunner.classify_media),
    "object-detection": Task("Image", ("media_path",), TaskRunner.detect_objects),
    "automatic-speech-recognition": Task(
        "Audio", ("media_path",), TaskRunner.transcribe_speech
    ),
    "audio-classification": Task("Audio", ("media_path",), TaskRunner.classify_media),
    "text-to-speech": Task("Audio", ("prompt",), TaskRunner.synthesize_speech),
    "image-text-to-text": Task(
        "Multimodal", ("media_path", "prompt"), TaskRunner.caption_images
    ),
}
