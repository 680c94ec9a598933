"""DuckDB reference queries for the jobs in ``queries.files`` whose results need no file parsing."""

from tablewright.queries.datasets_sql import ACCOUNT_COLUMN_KINDS, ACCOUNTS_WITHOUT_NAN

EXPORT_ACCOUNTS_CSV = f"""
SELECT * EXCLUDE (row_id) REPLACE (
    {", ".join(f"nullif({name}, '') AS {name}" for name, kind in ACCOUNT_COLUMN_KINDS.items() if kind == "text")})
FROM {ACCOUNTS_WITHOUT_NAN}
"""

LOAD_SPLIT_DATASET = """
SELECT *, CASE label_no WHEN 0 THEN 'not_equivalent' WHEN 1 THEN 'equivalent' END AS label_name
FROM sentence_pairs
"""

LOAD_LABELLED_IMAGES = """
SELECT image_id, split_name, len(pixels)::INT AS n_values,
    CASE WHEN label_no BETWEEN 0 AND 9 THEN
        ['plane', 'car', 'bird', 'cat', 'deer', 'dog', 'frog', 'horse', 'ship', 'truck'][label_no + 1]
    END AS class_name,
    CASE WHEN n_values IS DISTINCT FROM 3072 THEN 'bad_shape'
        WHEN len([pixel FOR pixel IN pixels IF pixel BETWEEN 0 AND 255]) < 3072 THEN 'bad_pixel'
        WHEN class_name IS NULL THEN 'bad_label'
        ELSE 'ok' END AS status
FROM labelled_images
"""

GATHER_MEDIA_INPUTS = """
SELECT media_path,
    CASE lower(right(media_path, 4)) WHEN '.ppm' THEN 'image' WHEN '.wav' THEN 'audio' END AS media_kind,
    octet_length(payload) AS n_bytes, sha256(payload) AS sha256,
    (SELECT count(DISTINCT request_id) FROM task_requests WHERE media_path = files.media_path) AS n_requests
FROM media_files AS files WHERE media_kind IS NOT NULL AND n_bytes > 0
"""
