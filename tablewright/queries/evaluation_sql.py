"""DuckDB reference queries for ``queries.evaluation``."""

FINITE_OUTPUTS = """(
    SELECT *, list_max(logits) AS largest, (list_position(logits, list_max(logits)) - 1)::INT AS predicted_no
    FROM (SELECT DISTINCT ON (output_id) * FROM model_outputs)
    WHERE len(logits) > 0 AND len([logit FOR logit IN logits IF isfinite(logit)]) = len(logits))"""

OUTPUTS_WITH_EXP_SUM = f"""(
    SELECT *, list_sum([exp(logit - largest) FOR logit IN logits]) AS total FROM {FINITE_OUTPUTS})"""

OUTPUTS_WITH_LOSS = f"""(
    SELECT *, largest - logits[label_no + 1] + ln(total) AS loss FROM {OUTPUTS_WITH_EXP_SUM}
    WHERE label_no BETWEEN 0 AND len(logits) - 1)"""

POSTPROCESS_LOGITS = f"""
SELECT output_id, [exp(logit - largest) / total FOR logit IN logits] AS probabilities, predicted_no,
    1 / total AS confidence
FROM (SELECT DISTINCT output_id FROM model_outputs) LEFT JOIN {OUTPUTS_WITH_EXP_SUM} USING (output_id)
"""

CROSS_ENTROPY_BY_EPOCH = f"""
SELECT run_id, epoch_no,
    count(*) FILTER (phase = 'train') AS n_train,
    avg(loss) FILTER (phase = 'train') AS train_loss,
    count(*) FILTER (phase = 'validation') AS n_validation,
    avg(loss) FILTER (phase = 'validation') AS validation_loss
FROM {OUTPUTS_WITH_LOSS} WHERE phase IN ('train', 'validation') GROUP BY run_id, epoch_no
"""

LOSS_CURVE = f"""
WITH steps AS (
    SELECT run_id, epoch_no, step_no, avg(loss) AS loss FROM {OUTPUTS_WITH_LOSS}
    WHERE phase = 'train' AND step_no >= 0 GROUP BY ALL)
SELECT run_id, epoch_no, block_size, (step_no::BIGINT // block_size + 1) * block_size AS steps_done,
    avg(loss) AS mean_loss
FROM (SELECT *, unnest([10, 2000]) AS block_size FROM steps)
GROUP BY 1, 2, 3, 4 HAVING count(*) = block_size
"""

FINAL_ACCURACY_BY_RUN = f"""
SELECT run_id, epoch_no, count(*) AS n_outputs, count(*) FILTER (predicted_no = label_no) AS n_correct,
    n_correct / n_outputs AS accuracy, (100 * n_correct // n_outputs)::INT AS whole_percent
FROM {OUTPUTS_WITH_LOSS} WHERE phase = 'validation' GROUP BY run_id, epoch_no
QUALIFY epoch_no = max(epoch_no) OVER (PARTITION BY run_id)
"""

BINARY_METRICS_BY_EPOCH = f"""
SELECT run_id, epoch_no,
    count(*) FILTER (predicted_no = 1 AND label_no = 1) AS tp,
    count(*) FILTER (predicted_no = 1 AND label_no = 0) AS fp,
    count(*) FILTER (predicted_no = 0 AND label_no = 1) AS fn,
    count(*) FILTER (predicted_no = 0 AND label_no = 0) AS tn,
    (tp + tn) / count(*) AS accuracy,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM {OUTPUTS_WITH_LOSS} WHERE phase = 'validation' AND len(logits) = 2 GROUP BY run_id, epoch_no
"""
