SELECT * EXCLUDE (source_row), source_row // 100000 AS chunk_no FROM ${numbered_log}
