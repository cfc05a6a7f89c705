"""DuckDB reference queries for the published tags and the default serving database query."""

from shelftag.plans.shared_sql import render_per_label
from shelftag.plans.voting_sql import VOTE_TWO_MODELS

PARSED_TAG_LINES = rf"""
    WITH raw AS (
        SELECT file_name, line_no,
               regexp_extract_all(line || ',,,,,,,,,,,,', ' *("(?:[^"]|"")*"|[^,]*),', 1) AS fields
        FROM tag_file_lines WHERE line_no > 1
    ),
    unquoted AS (
        SELECT file_name, line_no,
               list_transform(
                   fields, lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
               ) AS texts
        FROM raw
    ),
    numbers AS (
        SELECT *,
               list_transform(
                   texts[4:12],
                   lambda flag: CASE WHEN regexp_full_match(flag, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
                                THEN try_cast(trunc(try_cast(flag AS DOUBLE)) AS INTEGER) END
               ) AS flags
        FROM unquoted
    )
    SELECT texts[1] AS id, texts[2] AS name, texts[3] AS storetype,
           {render_per_label("flags[{no}] AS pred_{key}")}, file_name, line_no
    FROM numbers
"""

ACCEPTED_TAGS = f"""
    SELECT * EXCLUDE (file_name, line_no) FROM ({PARSED_TAG_LINES})
    WHERE {render_per_label("pred_{key} IS NOT NULL", " AND ")}
"""

QUERY_SERVING_TABLE = f"""
    SELECT storetype, count(*) AS n_rows, count(DISTINCT id) AS n_stores,
           {render_per_label("count(*) FILTER (pred_{key} = 1) AS n_{key}")}
    FROM ({ACCEPTED_TAGS})
    GROUP BY storetype
"""

PUBLISH_VOTE_FILE = VOTE_TWO_MODELS

AUDITED_TAG_LINES = f"""
    WITH records AS (
        SELECT *, [{render_per_label("pred_{key}")}] AS flags,
               len(regexp_extract_all(line || ',', ' *("(?:[^"]|"")*"|[^,]*),'))::INTEGER AS n_fields
        FROM ({PARSED_TAG_LINES}) JOIN tag_file_lines USING (file_name, line_no)
    )
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS record_no,
           id, name, storetype, n_fields,
           if(n_fields <> 12, ['field_count'], []) || if(id = '', ['no_id'], [])
           || if(len(list_filter(flags, lambda flag: flag IN (0, 1))) < 9, ['bad_flag'], [])
           || if(id <> '' AND count(DISTINCT flags) OVER (PARTITION BY id) > 1, ['conflict'], []) AS findings
    FROM records
"""
