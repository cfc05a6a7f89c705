"""DuckDB SQL fragments shared by the reference queries of several jobs.

The queries are written for clarity and follow the definitions literally. They share no logic with the
Spark operators, so comparing the two gives an independent check.
"""

from shelftag.labels import LABELS


def render_per_label(template: str, separator: str = ", ") -> str:
    """Render the template once per label, filling in ``{key}``, ``{value}``, ``{flag}`` and the 1-based ``{no}``."""
    return separator.join(
        template.format(
            key=label.key, value=label.value, flag=label.sheet_flag, no=label_no
        )
        for label_no, label in enumerate(LABELS, start=1)
    )


LABEL_ROWS = f"""(
    SELECT * FROM (VALUES {render_per_label("({no}, '{key}', '{value}')")}) AS rows (label_no, label, label_value)
)"""

MULTI_SOURCE_STORES = """(
    SELECT * FROM candidate_stores
    WHERE appcode LIKE '%,%' AND (appcode LIKE '%高德%' OR appcode LIKE '%腾讯%' OR appcode LIKE '%百度%')
)"""

KNOWN_LABELS = """(
    SELECT DISTINCT store_id AS id, drink_label
    FROM sku_labels JOIN store_skus USING (sku_code)
    WHERE sku_name IS NOT NULL
)"""

REVIEWED_LABELS_LONG = f"""(
    SELECT row_id, id, name, storetype, label_no, label, label_value,
           coalesce([{render_per_label("{flag}")}][label_no] = 1, false) AS truth
    FROM reviewed_stores, {LABEL_ROWS}
)"""

MODEL_SCORES_LONG = f"""(
    SELECT id, model, label_no, label, CASE WHEN NOT isnan(raw) THEN raw END AS score
    FROM (SELECT *, [{render_per_label("score_{key}")}][label_no] AS raw FROM model_scores, {LABEL_ROWS})
)"""

MAX_SCORES = f"(SELECT id, model, label, max(score) AS score FROM {MODEL_SCORES_LONG} GROUP BY ALL)"

PIVOTED_SCORES = f"""(
    SELECT id, label,
           max(score) FILTER (model = 'proto') AS proto,
           max(score) FILTER (model = 'sim') AS sim,
           max(score) FILTER (model = 'textcnn') AS textcnn,
           count(*) FILTER (model IN ('proto', 'sim')) AS n_voters,
           count(*) AS n_models
    FROM {MAX_SCORES}
    GROUP BY id, label
)"""

TRIMMED_TERMS = r"""(
    SELECT kind, category,
           regexp_replace(term, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS term
    FROM terms
)"""

_HAN_RANGES = r"\x{4E00}-\x{4E27}\x{4E29}-\x{9FA5}"


def clean_text_sql(text: str) -> str:
    """Return a SQL expression that cleans a name.

    DuckDB's regexes have no lookarounds, so overlapping matches of the "x" separator need two passes.
    """
    text = rf"regexp_replace({text}, '\([^)\n]*\)|[^A-Za-z0-9{_HAN_RANGES}]', ' ', 'g')"
    for separator_pattern in (
        f"([{_HAN_RANGES}])[xX]([{_HAN_RANGES}])",
        "([A-Z])x([A-Z])",
    ) * 2:
        text = rf"regexp_replace({text}, '{separator_pattern}', '\1 \2', 'g')"
    return text


def segment_text_sql(table: str, text: str = "name") -> str:
    """Return SQL that segments each distinct ``name`` in a table into ``words``, one word per recursion step."""
    return f"""(
        WITH RECURSIVE
        names AS (SELECT DISTINCT name FROM {table} WHERE name IS NOT NULL),
        runs AS (
            SELECT name, unnest(found) AS run, generate_subscripts(found, 1) AS run_no
            FROM (SELECT name, regexp_extract_all({text}, '[A-Za-z0-9]+|[{_HAN_RANGES}]+') AS found FROM names)
        ),
        tails AS (
            SELECT run, start, run[start:] AS tail
            FROM (SELECT run, unnest(range(1, length(run) + 1)) AS start FROM (SELECT DISTINCT run FROM runs))
        ),
        steps AS MATERIALIZED (
            SELECT run, start,
                   CASE WHEN run < '~' THEN run ELSE coalesce(max_by(term, length(term)), tail[1]) END AS word
            FROM tails
            LEFT JOIN (SELECT term FROM {TRIMMED_TERMS} WHERE kind = 'keep')
                ON term[1] = tail[1] AND starts_with(tail, term)
            GROUP BY run, start, tail
        ),
        walk AS (
            SELECT * FROM steps WHERE start = 1
            UNION ALL
            SELECT steps.* FROM walk
            JOIN steps ON steps.run = walk.run AND steps.start = walk.start + length(walk.word)
        )
        SELECT name, coalesce(list(word ORDER BY run_no, start) FILTER (word IS NOT NULL), []) AS words
        FROM names LEFT JOIN runs USING (name) LEFT JOIN walk USING (run)
        GROUP BY name
    )"""


def cut(table: str) -> str:
    """Return SQL that cleans each distinct ``name``, segments it into ``words`` and removes stop words.

    A name made up entirely of stop words keeps all of them.
    """
    return f"""(
        SELECT name, CASE WHEN len(kept) > 0 THEN kept ELSE words END AS words
        FROM (
            SELECT name, words, list_filter(words, lambda word: NOT list_contains(stop, word)) AS kept
            FROM {segment_text_sql(table, clean_text_sql("name"))},
                 (SELECT coalesce(list(term), []) AS stop FROM {TRIMMED_TERMS} WHERE kind = 'stop')
        )
    )"""
