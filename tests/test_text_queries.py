"""Test the text queries against a pure-Python reference WordPiece tokenizer."""

import re
from collections import Counter, defaultdict

import tokenizers

from tablewright.queries import text
from tests import plain
from tests.support import assert_rows_equal, rows_of, read_table_rows

QUERIES = [
    text.tokenize_subwords,
    text.compare_tokenizations,
    text.encode_and_pad_prompts,
    text.encode_sentence_pairs,
    text.decode_token_ids,
    text.collate_validation_batches,
    text.collate_training_batches,
    text.batch_plan_report,
    text.encode_corpus_with_tokenizer_file,
]


def split_into_batches(items: list) -> list[list]:
    return [items[start : start + 8] for start in range(0, len(items), 8)]


def padded(
    model: plain.StoredModel, tokens: list[str], type_ids: list[int], seq_len: int
) -> tuple[list, list, list]:
    n_pad = seq_len - len(tokens)
    return (
        model.ids(tokens + ["[PAD]"] * n_pad),
        type_ids + [0] * n_pad,
        [1] * len(tokens) + [0] * n_pad,
    )


def test_prompts_are_tokenized_into_subwords(results, any_dir, stored_model):
    tokens_by_id = {
        row["request_id"]: stored_model.tokenize(row["prompt"])
        for row in plain.prompts(any_dir)
    }
    assert_rows_equal(
        results[text.tokenize_subwords],
        [
            (request_id, tokens, stored_model.ids(tokens))
            for request_id, tokens in tokens_by_id.items()
        ],
    )


def test_tokenization_stats_match_reference(results, any_dir, stored_model):
    pairs = read_table_rows(any_dir, "sentence_pairs")
    texts = [
        pair[name]
        for pair in pairs
        for name in ("sentence1", "sentence2")
        if pair[name] is not None
    ]
    expected = []
    for method, tokenize in {
        "word": str.split,
        "character": list,
        "subword": stored_model.tokenize,
    }.items():
        tokenized = [tokenize(sentence) for sentence in texts]
        counts = Counter(token for tokens in tokenized for token in tokens)
        n_unknown = sum(
            count
            for token, count in counts.items()
            if token == "[UNK]" or token not in stored_model.id
        )
        expected.append(
            (
                method,
                len(texts),
                counts.total(),
                len(counts),
                max(map(len, tokenized), default=0),
                n_unknown,
            )
        )
    assert_rows_equal(results[text.compare_tokenizations], expected)


def test_prompts_are_padded_to_longest_sequence(results, any_dir, stored_model):
    encoded = {
        row["request_id"]: stored_model.encode(row["prompt"], 126)
        for row in plain.prompts(any_dir)
    }
    seq_len = max(map(len, encoded.values()), default=0)
    expected = [
        (
            request_id,
            len(tokens),
            *padded(stored_model, tokens, [0] * len(tokens), seq_len),
        )
        for request_id, tokens in encoded.items()
    ]
    assert_rows_equal(results[text.encode_and_pad_prompts], expected)


def test_pairs_are_encoded_and_decoded(results, any_dir, stored_model):
    encoded, decoded = [], []
    for pair in plain.load_complete_pairs(any_dir):
        tokens, type_ids = stored_model.encode_pair(pair)
        non_special = [token for token in tokens if token not in plain.SPECIAL_TOKENS]
        encoded.append(
            (
                pair["pair_id"],
                pair["split_name"],
                pair["label_no"],
                *padded(stored_model, tokens, type_ids, 0),
            )
        )
        decoded.append(
            (
                pair["pair_id"],
                tokens,
                plain.detokenize(tokens),
                plain.detokenize(non_special),
            )
        )
    assert_rows_equal(results[text.encode_sentence_pairs], encoded)
    assert_rows_equal(results[text.decode_token_ids], decoded)


def test_validation_batches_use_dynamic_padding(results, any_dir, stored_model):
    expected = []
    for batch_no, pairs in enumerate(
        split_into_batches(plain.load_complete_pairs(any_dir, "validation"))
    ):
        encodings = [stored_model.encode_pair(pair) for pair in pairs]
        seq_len = max(len(tokens) for tokens, _ in encodings)
        labels = [
            -1 if pair["label_no"] is None else pair["label_no"] for pair in pairs
        ]
        matrices = zip(
            *(padded(stored_model, *encoding, seq_len) for encoding in encodings),
            strict=True
        )
        expected.append(
            (batch_no, seq_len, [pair["pair_id"] for pair in pairs], labels, *matrices)
        )
    assert_rows_equal(results[text.collate_validation_batches], expected)


def test_each_training_pair_is_batched_once_per_epoch(results, any_dir, stored_model):
    result = results[text.collate_training_batches]
    positions = {
        (row["pair_id"], row["epoch_no"]): row["position_no"] for row in rows_of(result)
    }
    pairs = [
        pair
        for pair in plain.load_complete_pairs(any_dir, "train")
        if pair["label_no"] in (0, 1)
    ]
    expected = []
    for epoch_no in (1, 2, 3):
        shuffled = sorted(
            (positions[pair["pair_id"], epoch_no], pair) for pair in pairs
        )
        for batch_no, batch in enumerate(
            split_into_batches([pair for _, pair in shuffled])
        ):
            encodings = [stored_model.encode_pair(pair) for pair in batch]
            seq_len = max(len(tokens) for tokens, _ in encodings)
            for offset, (pair, (tokens, type_ids)) in enumerate(
                zip(batch, encodings, strict=True)
            ):
                keys = (pair["pair_id"], epoch_no, 8 * batch_no + offset, batch_no)
                expected.append(
                    (
                        *keys,
                        pair["label_no"],
                        len(tokens),
                        *padded(stored_model, tokens, type_ids, seq_len),
                    )
                )
    assert_rows_equal(result, expected)


def test_batch_plan_counts_tokens_per_padding_strategy(results, any_dir, stored_model):
    lengths_by_split = defaultdict(list)
    for pair in plain.load_complete_pairs(any_dir):
        lengths_by_split[pair["split_name"]].append(
            len(stored_model.encode_pair(pair)[0])
        )
    expected = []
    for split, lengths in lengths_by_split.items():
        batches = split_into_batches(lengths)
        totals = (
            sum(lengths),
            sum(len(batch) * max(batch) for batch in batches),
            len(lengths) * max(lengths),
        )
        expected.append(
            (split, len(lengths), len(batches), 3 * len(batches), max(lengths), *totals)
        )
    assert_rows_equal(results[text.batch_plan_report], expected)


def test_tokenizer_file_encodes_full_documents_losslessly(results, any_dir):
    path = text.default_tokenizer_path(text.DEFAULT_TOKENIZER_FILE)
    reference = tokenizers.Tokenizer.from_file(re.sub("^file://", "", path))
    reference.encode_special_tokens = True
    texts = {
        row["doc_id"]: row["text"]
        for row in read_table_rows(any_dir, "documents")
        if row["text"] is not None
    }
    encoded = zip(
        texts.items(), reference.encode_batch(list(texts.values())), strict=True
    )
    expected = [
        (doc_id, enc.ids, len(enc.ids), original) for (doc_id, original), enc in encoded
    ]
    assert_rows_equal(results[text.encode_corpus_with_tokenizer_file], expected)
