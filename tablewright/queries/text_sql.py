"""DuckDB reference SQL for the queries in ``queries.text`` that do not need a subword tokenizer."""

TRUNCATE_PROMPTS = """
SELECT DISTINCT request_id, length(prompt)::INT AS n_chars, substr(prompt, 1, 128) AS short_prompt,
    length(prompt) > 128 AS was_cut
FROM task_requests WHERE prompt IS NOT NULL
"""

MAP_PAIR_BATCHES = r"""
SELECT * EXCLUDE (words1, words2), len(words1)::INT AS n_words1, len(words2)::INT AS n_words2,
    (list_unique(words1) + list_unique(words2) - list_unique(words1 || words2))::INT AS n_shared
FROM (
    SELECT *, regexp_extract_all(sentence1, '[^ \t\n\r]+') AS words1,
        regexp_extract_all(sentence2, '[^ \t\n\r]+') AS words2
    FROM sentence_pairs)
"""

LOOK_UP_WORD_IDS = r"""
WITH split AS (
    SELECT DISTINCT request_id, regexp_extract_all(prompt, '[^\t-\r\x{85}\p{Z}]+') AS tokens
    FROM task_requests WHERE prompt IS NOT NULL),
found AS (
    SELECT request_id,
        list(coalesce(token_id, (SELECT token_id FROM vocabulary WHERE token = '[UNK]')) ORDER BY place)
            AS ids
    FROM (SELECT request_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM split)
    LEFT JOIN vocabulary USING (token)
    GROUP BY request_id)
SELECT request_id, tokens, coalesce(ids, []) AS token_ids FROM split LEFT JOIN found USING (request_id)
"""
