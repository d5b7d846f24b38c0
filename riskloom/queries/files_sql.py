"""DuckDB SQL for the file queries that do not parse file contents."""

FIND_DATASETS = r"""
    SELECT *, matched OR NOT bool_or(matched) OVER () AS selected
    FROM (
        SELECT path, regexp_extract(path, '[^/]*$') AS file_name,
            regexp_extract(path, '[^.]*$') AS file_format, octet_length(content) AS n_bytes,
            regexp_matches(lower(file_name), 'diab|glucose|pima') AS matched
        FROM data_files
        WHERE regexp_full_match(path, '(?s)(imported/)?data/.*\.(csv|xlsx|parquet)'))"""
