"""DuckDB reference queries for the jobs in ``queries.features`` that use no randomness."""

TEXT_FEATURES = "husk_shape, husk_tint, scent, is_waxy, vein_style, stem_base, has_thorns, sap_tint, soil, growth"

SPECIMEN_CELLS = f"""(
    SELECT specimen_id, class_name, unnest(range(11)) AS col_no,
        unnest(string_split('{TEXT_FEATURES}, lobe_count', ', ')) AS col_name,
        unnest([{TEXT_FEATURES}, NULL]) AS category_str,
        unnest(list_resize([]::DOUBLE[], 10) || [CASE WHEN NOT isnan(lobe_count) THEN lobe_count END])
            AS category_num
    FROM specimens)"""

READABLE_IMAGES = """(
    FROM labelled_images
    WHERE len(pixels) = 3072 AND len([pixel FOR pixel IN pixels IF pixel BETWEEN 0 AND 255]) = 3072)"""

PIXEL_VALUES = f"""(
    SELECT *,
        (pixel / 255 - [0.4914, 0.4822, 0.4465][place % 3 + 1]) / [0.2470, 0.2435, 0.2616][place % 3 + 1]
        AS normalized
    FROM (
        SELECT image_id, split_name, label_no, unnest(pixels) AS pixel, unnest(range(3072)) AS place
        FROM {READABLE_IMAGES}))"""

FIT_ONE_HOT_CATEGORIES = f"""
SELECT (row_number() OVER (ORDER BY col_no, category_str NULLS LAST, category_num NULLS LAST) - 1)::INT
        AS feature_no,
    col_name, category_str, category_num, count(*) AS n_rows
FROM {SPECIMEN_CELLS} WHERE class_name IS NOT NULL GROUP BY col_no, col_name, category_str, category_num
"""

ENCODE_NEW_SPECIMENS = f"""
WITH fitted AS ({FIT_ONE_HOT_CATEGORIES}),
located AS (
    SELECT specimen_id, list(feature_no) AS positions, (SELECT count(*) FROM fitted) AS width,
        coalesce(list(cell.col_name ORDER BY col_no) FILTER (feature_no IS NULL), []) AS unknown_columns
    FROM {SPECIMEN_CELLS} AS cell
    LEFT JOIN fitted ON fitted.col_name = cell.col_name
        AND fitted.category_str IS NOT DISTINCT FROM cell.category_str
        AND fitted.category_num IS NOT DISTINCT FROM cell.category_num
    WHERE class_name IS NULL GROUP BY specimen_id)
SELECT specimen_id,
    CASE WHEN len(unknown_columns) = 0
        THEN [list_contains(positions, place)::FLOAT FOR place IN range(width)] END AS features,
    unknown_columns
FROM located
"""

NORMALIZE_IMAGES = f"""
SELECT image_id, label_no, list(normalized::FLOAT ORDER BY place % 3, place) AS tensor
FROM {PIXEL_VALUES} GROUP BY image_id, label_no
"""

DENORMALIZE_IMAGES = f"""
SELECT image_id, list((normalized / 2 + 0.5)::FLOAT ORDER BY place) AS picture
FROM {PIXEL_VALUES} GROUP BY image_id
"""

IMAGE_CHANNEL_STATS = f"""
SELECT (place % 3)::INT AS channel_no, count(*) AS n_values, avg(pixel) / 255 AS mean,
    stddev_samp(pixel) / 255 AS std
FROM {PIXEL_VALUES} WHERE split_name = 'train' GROUP BY 1
"""

ENCODE_CLASS_LABELS = """
SELECT specimen_id,
    CASE WHEN class_name IS NOT NULL THEN dense_rank() OVER (ORDER BY class_name NULLS LAST) - 1 END::INT
        AS label_no,
    class_name
FROM specimens
"""
