"""Catalog that maps inference tasks to models."""

from collections.abc import Callable, Mapping
from functools import cached_property

from pyspark.sql import SparkSession

from tablewright.models import media, text
from tablewright.models.model import Model
from tablewright.models.tokenizing import SubwordTokenizer, Tokenizer
from tablewright.models.weights import Layer, Vocabulary, load_vocabulary, load_weights
from tablewright.runtime import run_concurrently

GENERATION_TASKS = ("text-generation", "summarization", "translation")

MODEL_FACTORIES = {
    "sentiment-analysis": lambda catalog: text.text_classifier(
        catalog.vocabulary, catalog.layers["sentiment"]
    ),
    "text-classification": lambda catalog: text.text_classifier(
        catalog.vocabulary, catalog.layers["topic"]
    ),
    "zero-shot-classification": lambda catalog: text.sentence_encoder(
        catalog.vocabulary
    ),
    "feature-extraction": lambda catalog: text.feature_extractor(
        catalog.vocabulary, catalog.layers["pooler"]
    ),
    "ner": lambda catalog: text.token_tagger(
        catalog.vocabulary, catalog.layers["entity"]
    ),
    "fill-mask": lambda catalog: text.mask_filler(catalog.vocabulary),
    "question-answering": lambda catalog: text.span_scorer(
        catalog.vocabulary, catalog.layers["span"]
    ),
    **dict.fromkeys(
        GENERATION_TASKS,
        lambda catalog: text.text_generator(
            catalog.vocabulary, catalog.layers["next_token"]
        ),
    ),
    "image-classification": lambda catalog: media.byte_histogram_classifier(
        catalog.layers["picture"]
    ),
    "audio-classification": lambda catalog: media.byte_histogram_classifier(
        catalog.layers["sound"]
    ),
}


class ModelCatalog:
    """Models built lazily from the ``vocabulary`` and ``model_weights`` tables in ``data_dir``.

    ``models`` overrides the model for any task, and ``tokenizer`` overrides the text models' tokenizer.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        models: Mapping[str, Model] | None = None,
        tokenizer: Tokenizer | None = None,
    ):
        self._spark, self._data_dir = spark, data_dir
        self._supplied = dict(models or {})
        self._tokenizer = tokenizer
        self._built: dict[Callable, Model] = {}

    @cached_property
    def vocabulary(self) -> Vocabulary:
        return load_vocabulary(self._spark, self._data_dir)

    @cached_property
    def layers(self) -> dict[str, Layer]:
        return load_weights(self._spark, self._data_dir)

    @property
    def tokenizer(self) -> Tokenizer:
        return self._tokenizer or SubwordTokenizer(self.vocabulary)

    def load(self) -> None:
        """Load both tables eagerly so that concurrent jobs do not each read them."""
        run_concurrently(self._spark, lambda: self.vocabulary, lambda: self.layers)

    def has_model(self, task: str) -> bool:
        """Return whether the task has a stored or user-supplied model."""
        return task in self._supplied or task in MODEL_FACTORIES

    def __getitem__(self, task: str) -> Model:
        """Return the model for ``task``. Tasks that share a model get the same instance."""
        if task in self._supplied:
            return self._supplied[task]
        if task not in MODEL_FACTORIES:
            raise LookupError(
                f"There is no stored model for {task}; pass your own in models."
            )
        factory = MODEL_FACTORIES[task]
        if factory not in self._built:
            self._built[factory] = factory(self)
        return self._built[factory]
