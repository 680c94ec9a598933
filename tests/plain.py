"""Slow, row-by-row reference implementations of the jobs, written in plain Python without Spark."""

import math
import re
import string
import unicodedata
from collections import Counter
from functools import cache

import numpy as np

from tests.support import read_table_rows

SPECIAL_TOKENS = ("[PAD]", "[UNK]", "[CLS]", "[SEP]", "[MASK]")
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")
FILE_COLUMN_TYPES = {
    "account": "text",
    "home_branch": "text",
    "checking": "float",
    "savings": "float",
    "visits": "integer",
    "is_active": "boolean",
    "price": "text",
    "parcel": "text",
    "url": "text",
    "birthday": "text",
}


class DelimitedFile:
    """A delimited file parsed character by character. Each record is a (fields, is_well_formed) tuple."""

    def __init__(self, payload: bytes, delimiters: str = ",;\t"):
        self.encoding, text = self._decode(payload)
        header = ""
        while text and not header:
            header, line_feed, text = text.partition("\n")
            header = header.removesuffix("\r") if line_feed else header
        self.delimiter = max(delimiters, key=header.count) if header else None
        self.names = (
            ["_".join(name.lower().split()) for name in self._split(header)[0][0]]
            if header
            else []
        )
        self.collides = len(set(self.names)) < len(self.names)
        self.records = [
            (fields, quotes_closed and len(fields) <= len(self.names))
            for fields, quotes_closed in self._split(text)
        ]

    @staticmethod
    def _decode(payload: bytes) -> tuple[str, str]:
        codecs = {"utf-8": "utf-8-sig"} | (
            {"utf-16": "utf-16"} if payload[:2] in (b"\xff\xfe", b"\xfe\xff") else {}
        )
        for name, codec in codecs.items():
            try:
                return name, payload.decode(codec)
            except UnicodeDecodeError:
                continue
        return "latin-1", payload.decode("latin-1")

    def _split(self, text: str) -> list[tuple[list[str], bool]]:
        records, fields, state = [], [""], "line start"
        for char in re.findall(r"\r\n|.", text, re.DOTALL):
            if state == "quoted":
                if char == '"':
                    state = "after quote"
                else:
                    fields[-1] += char
            elif char == '"' and state != "plain":
                fields[-1] += '"' if state == "after quote" else ""
                state = "quoted"
            elif char == self.delimiter:
                fields, state = [*fields, ""], "field start"
            elif char in ("\n", "\r\n"):
                records += [] if state == "line start" else [(fields, True)]
                fields, state = [""], "line start"
            else:
                fields[-1] += char
                state = "plain"
        return records + (
            [] if state == "line start" else [(fields, state != "quoted")]
        )

    def typed_rows(self) -> dict[int, dict]:
        """Return the valid records, cast to their column types and keyed by record number."""
        rows = {}
        for record_no, (fields, is_well_formed) in enumerate(self.records):
            raw_values = {
                name: field
                for name, field in zip(self.names, fields, strict=False)
                if field not in NULL_MARKERS
            }
            row = {
                name: (
                    cast_value(raw_values[name], dtype) if name in raw_values else None
                )
                for name, dtype in FILE_COLUMN_TYPES.items()
            }
            if (
                is_well_formed
                and not self.collides
                and all(row[name] is not None for name in row if name in raw_values)
            ):
                rows[record_no] = row
        return rows


def cast_value(text: str, dtype: str):
    if dtype == "integer":
        return (
            int(text)
            if re.fullmatch("[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
            else None
        )
    if dtype == "float":
        return (
            float(text)
            if re.fullmatch(
                r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|-?inf", text
            )
            else None
        )
    return (
        {"true": True, "false": False}.get(text.lower()) if dtype == "boolean" else text
    )


def quantile(values: list[float], probability: float) -> float | None:
    if not values:
        return None
    rank = probability * (len(values) - 1)
    sorted_values = sorted(values)
    lower = sorted_values[math.floor(rank)]
    upper = sorted_values[math.ceil(rank)]
    if math.isinf(lower) or math.isinf(upper):
        return None if lower == -upper else lower + upper
    return lower + (upper - lower) * (rank % 1)


def suggestions(column: list, is_numeric: bool) -> list[list]:
    """Return the suggested repairs for each cell's issues, in rule order."""
    non_null = [value for value in column if value is not None]
    if is_numeric:
        q1, median, q3 = (
            quantile(non_null, probability) for probability in (0.25, 0.5, 0.75)
        )
        has_iqr_bounds = (
            None not in (q1, q3) and math.isfinite(q1) and math.isfinite(q3)
        )

        def suggest_numeric_repairs(value: float) -> list:
            is_outlier = has_iqr_bounds and not q1 - 1.5 * (
                q3 - q1
            ) <= value <= q3 + 1.5 * (q3 - q1)
            return (
                [None] * math.isinf(value) + [0.0] * (value < 0) + [median] * is_outlier
            )

        return [
            [median] if value is None else suggest_numeric_repairs(value)
            for value in column
        ]

    def suggest_text_repairs(value: str) -> list:
        repairs = []
        if re.fullmatch(r"\$[0-9,]+(\.[0-9]+)?", value):
            repairs.append(re.sub("[$,]", "", value) or None)
        elif digits := re.search("[0-9]+", value):
            repairs.append(digits[0].lstrip("0") or "0")
        return repairs + re.findall(r"(?ais)\Ahttps?://(.*)", value)

    counts = Counter(non_null)
    mode = min(counts, key=lambda value: (-counts[value], value), default="UNK")
    return [
        (
            [mode]
            if value is None
            else suggest_text_repairs(value) if isinstance(value, str) else []
        )
        for value in column
    ]


def finite(value):
    return None if isinstance(value, float) and not math.isfinite(value) else value


def softmax(logits) -> np.ndarray:
    weights = np.exp(np.array(logits) - max(logits))
    return weights / weights.sum()


def detokenize(tokens: list[str]) -> str:
    return " ".join(tokens).replace(" ##", "")


class StoredModel:
    """A reference model built from the vocabulary and layer weights in a data directory."""

    def __init__(self, data_dir: str):
        entries = sorted(
            read_table_rows(data_dir, "vocabulary"), key=lambda entry: entry["token_id"]
        )
        self.id = {entry["token"]: entry["token_id"] for entry in entries}
        self.embedding = {
            entry["token"]: np.array(entry["embedding"]) for entry in entries
        }
        self.all_tokens, self.all_embeddings = list(self.id), np.array(
            list(self.embedding.values())
        )
        self.units = {}
        for unit in sorted(
            read_table_rows(data_dir, "model_weights"), key=lambda unit: unit["unit_no"]
        ):
            self.units.setdefault(unit["layer"], []).append(
                {**unit, "weights": np.array(unit["weights"])}
            )
        self.pieces = cache(self._pieces)

    def layer(self, name: str, vector: np.ndarray) -> np.ndarray:
        return np.array(
            [unit["bias"] + unit["weights"] @ vector for unit in self.units[name]]
        )

    def labels(self, name: str) -> list[str]:
        return [unit["unit_name"] for unit in self.units[name]]

    def best(self, name: str, vector: np.ndarray) -> tuple[str, float]:
        logits = self.layer(name, vector)
        return self.labels(name)[logits.argmax()], softmax(logits).max()

    def total(self, tokens: list[str]) -> np.ndarray:
        return sum((self.embedding[token] for token in tokens), np.zeros(16))

    def mean(self, tokens: list[str]) -> np.ndarray:
        return self.total(tokens) / max(len(tokens), 1)

    def ids(self, tokens: list[str]) -> list[int]:
        return [self.id[token] for token in tokens]

    def tokenize(self, text: str) -> list[str]:
        tokens = []
        for part in re.split(f"({'|'.join(map(re.escape, SPECIAL_TOKENS))})", text):
            tokens += (
                [part]
                if part in SPECIAL_TOKENS
                else [piece for word in _words(part) for piece in self.pieces(word)]
            )
        return tokens

    def encode(self, text: str, max_tokens: int | None = 510) -> list[str]:
        return ["[CLS]", *self.tokenize(text)[:max_tokens], "[SEP]"]

    def encode_pair(self, pair: dict) -> tuple[list[str], list[int]]:
        """Return the tokens and token type IDs, truncating longest-first until the pair fits."""
        first = self.tokenize(pair["sentence1"])
        second = self.tokenize(pair["sentence2"])
        shorter, longer = (
            (first, second) if len(first) <= len(second) else (second, first)
        )
        while len(first) + len(second) > 509:
            (longer if len(longer) > len(shorter) else shorter).pop()
        return ["[CLS]", *first, "[SEP]", *second, "[SEP]"], [0] * (len(first) + 2) + [
            1
        ] * (len(second) + 1)

    def _pieces(self, word: str) -> list[str]:
        pieces, remaining = [], word
        while remaining:
            prefix = "##" if pieces else ""
            size = next(
                (
                    size
                    for size in range(min(len(remaining), 100), 0, -1)
                    if prefix + remaining[:size] in self.id
                ),
                0,
            )
            if not size or len(word) > 100:
                return ["[UNK]"]
            pieces.append(prefix + remaining[:size])
            remaining = remaining[size:]
        return pieces


def _words(text: str) -> list[str]:
    cleaned = "".join(
        char
        for char in text
        if char in "\t\n\r" or unicodedata.category(char) not in ("Cc", "Cf")
    )
    return "".join(map(_normalize_char, unicodedata.normalize("NFD", cleaned))).split()


@cache
def _normalize_char(char: str) -> str:
    category = unicodedata.category(char)
    if (
        category.startswith("P")
        or char in string.punctuation
        or "\u3400" <= char <= "\u9fff"
    ):
        return f" {char} "
    return "" if category == "Mn" else char.lower()


def requests(data_dir: str, *tasks: str) -> list[dict]:
    """Return deduplicated requests with trimmed task names and dict settings, optionally filtered by task."""
    rows_by_id = {
        row["request_id"]: row for row in read_table_rows(data_dir, "task_requests")
    }
    normalized = [
        {
            **row,
            "task": row["task"] and row["task"].strip(" "),
            "settings": row["settings"] or {},
        }
        for row in rows_by_id.values()
    ]
    return [row for row in normalized if not tasks or row["task"] in tasks]


def prompts(data_dir: str, *tasks: str) -> list[dict]:
    return [row for row in requests(data_dir, *tasks) if row["prompt"] is not None]


def load_complete_pairs(data_dir: str, split: str | None = None) -> list[dict]:
    pairs = sorted(
        read_table_rows(data_dir, "sentence_pairs"), key=lambda pair: pair["pair_id"]
    )
    return [
        pair
        for pair in pairs
        if None not in (pair["sentence1"], pair["sentence2"])
        and split in (None, pair["split_name"])
    ]


def load_valid_images(data_dir: str) -> list[dict]:
    images = read_table_rows(data_dir, "labelled_images")
    return [
        image
        for image in images
        if len(image["pixels"] or []) == 3072
        and set(image["pixels"]) <= set(range(256))
    ]


def impute_iteratively(matrix: np.ndarray, max_iter: int = 10) -> np.ndarray:
    """Iteratively impute the NaN values in a matrix, refitting each regression directly on the rows."""
    is_missing = np.isnan(matrix)
    usable_cols = [
        col for col in range(matrix.shape[1]) if not is_missing[:, col].all()
    ]
    imputed = matrix.copy()
    for col in usable_cols:
        imputed[is_missing[:, col], col] = matrix[~is_missing[:, col], col].mean()
    for _ in range(max_iter if usable_cols else 0):
        previous = imputed.copy()
        for col in sorted(usable_cols, key=lambda col: is_missing[:, col].sum()):
            predictors = np.column_stack(
                [
                    np.ones(len(imputed)),
                    imputed[:, [other for other in usable_cols if other != col]],
                ]
            )
            weights, *_ = np.linalg.lstsq(
                predictors[~is_missing[:, col]], imputed[~is_missing[:, col], col]
            )
            imputed[is_missing[:, col], col] = predictors[is_missing[:, col]] @ weights
        if np.nansum(np.abs(imputed - previous), axis=1).max() < 1e-3 * np.nanmax(
            np.abs(matrix)
        ):
            break
    return imputed
