"""DuckDB reference SQL for the :mod:`shelftag.plans.scoring` jobs, using the model stored in the warehouse."""

from shelftag.plans.evaluation_sql import multilabel_metrics_sql
from shelftag.plans.shared_sql import (
    LABEL_ROWS,
    MULTI_SOURCE_STORES,
    REVIEWED_LABELS_LONG,
    render_per_label,
)

_CANDIDATES = "(SELECT name, category1_new AS storetype FROM candidate_stores)"


def _tensor_sql(name: str) -> str:
    return f"(SELECT row_no + 1 AS row_no, vals FROM model_weights WHERE tensor = '{name}')"


def _vector_sql(name: str) -> str:
    return f"(SELECT vals FROM model_weights WHERE tensor = '{name}')"


def _token_windows_sql(table: str) -> str:
    """Return SQL that tokenizes, pads and encodes each distinct name and store type pair.

    Pairs are truncated to 11 text tokens by dropping the highest positions first. On ties, the store
    type's token is dropped before the name's.
    """
    return f"""(
        WITH texts AS (
            SELECT DISTINCT name, storetype,
                   regexp_extract_all(name, '[^ ]') AS a, regexp_extract_all(storetype, '[^ ]') AS b
            FROM {table} WHERE name <> '' AND storetype <> ''
        ),
        kept AS (
            SELECT *, list_sort(range(0, 2 * len(a), 2) || range(1, 2 * len(b), 2))[:11] AS turns FROM texts
        ),
        laid_out AS (
            SELECT name, storetype, len(a) + len(b) > 11 AS truncated,
                   ['[CLS]'] || a[:len(list_filter(turns, lambda turn: turn & 1 = 0))] || ['[SEP]']
                   || b[:len(list_filter(turns, lambda turn: turn & 1 = 1))] || ['[SEP]'] AS tokens
            FROM kept
        )
        SELECT name, storetype, truncated,
               list(coalesce(known.token_id, other.token_id) ORDER BY place) AS input_ids,
               list((place <= len(tokens))::INTEGER ORDER BY place) AS attention_mask,
               flatten(list(coalesce(known.embedding, other.embedding) ORDER BY place)) AS encoding
        FROM (SELECT *, unnest(range(1, 15)) AS place FROM laid_out)
        LEFT JOIN token_vocab AS known ON known.token = coalesce(tokens[place], '[PAD]')
        JOIN token_vocab AS other ON other.token = '[UNK]'
        GROUP BY name, storetype, truncated
    )"""


def _points(table: str) -> str:
    return f"""(
        SELECT name, storetype,
               list(list_dot_product(encoding, vals) + {_vector_sql("projection_bias")}[row_no] ORDER BY row_no)
                   AS embedding
        FROM {_token_windows_sql(table)}, {_tensor_sql("projection")}
        GROUP BY name, storetype
    )"""


def _prototype_distances_sql(table: str) -> str:
    return f"""(
        SELECT name, storetype, row_no AS label_no, list_distance(embedding, vals) AS distance
        FROM {_points(table)}, {_tensor_sql("prototypes")}
    )"""


def text_scores(table: str) -> str:
    """Return SQL that computes the nine label ``scores`` for each distinct ``name`` and ``storetype`` pair."""
    return f"""(
        SELECT name, storetype,
               list(
                   1 / (1 + exp(-list_dot_product(normalised, vals) - {_vector_sql("head_bias")}[row_no]))
                   ORDER BY row_no
               ) AS scores
        FROM (
            SELECT name, storetype,
                   list(
                       {_vector_sql("norm_scale")}[label_no] * (distance - {_vector_sql("norm_mean")}[label_no])
                       / sqrt({_vector_sql("norm_var")}[label_no] + 0.00001) + {_vector_sql("norm_shift")}[label_no]
                       ORDER BY label_no
                   ) AS normalised
            FROM {_prototype_distances_sql(table)}
            GROUP BY name, storetype
        ), {_tensor_sql("head")}
        GROUP BY name, storetype
    )"""


ENCODE_NAME_TYPE_PAIRS = f"""
    SELECT name, storetype, input_ids, attention_mask, truncated FROM {_token_windows_sql(_CANDIDATES)}
"""

EMBED_STORE_TEXT = f"SELECT * FROM {_points(_CANDIDATES)}"

PROTOTYPE_DISTANCES = f"""
    SELECT name, storetype, {render_per_label("max(distance) FILTER (label_no = {no}) AS dist_{key}")},
           first(label ORDER BY distance, label_no) AS nearest_label
    FROM {_prototype_distances_sql(_CANDIDATES)} JOIN {LABEL_ROWS} USING (label_no)
    GROUP BY name, storetype
"""

NORMALIZE_DISTANCES = f"""
    SELECT *, (distance - mean_distance) / sqrt(var_distance + 0.00001) AS normalized
    FROM (
        SELECT row_id, label, distance,
               avg(distance) OVER (PARTITION BY label) AS mean_distance,
               var_pop(distance) OVER (PARTITION BY label) AS var_distance
        FROM {REVIEWED_LABELS_LONG} JOIN {_prototype_distances_sql("reviewed_stores")} USING (name, storetype, label_no)
    )
"""

INIT_PROTOTYPES = f"""
    WITH means AS (
        SELECT label, axis, count(*) AS n, avg(number) AS mean
        FROM (
            SELECT label, unnest(embedding) AS number, generate_subscripts(embedding, 1) AS axis
            FROM {REVIEWED_LABELS_LONG} JOIN {_points("reviewed_stores")} USING (name, storetype)
            WHERE truth
        )
        GROUP BY label, axis
    )
    SELECT label, coalesce(max(n), 0) AS n_positive, list(mean ORDER BY axis) FILTER (n > 0) AS prototype
    FROM {LABEL_ROWS} LEFT JOIN means USING (label)
    GROUP BY label
"""

# Scores for every multi-source row with both a name and a store type, including duplicates.
SCORED_CANDIDATE_ROWS = f"""
    WITH chosen AS (SELECT id, name, category1_new AS storetype FROM {MULTI_SOURCE_STORES})
    SELECT id, name, storetype, {render_per_label("scores[{no}] AS score_{key}")}
    FROM chosen JOIN {text_scores("chosen")} USING (name, storetype)
"""

SCORE_CANDIDATE_STORES = f"SELECT DISTINCT * FROM ({SCORED_CANDIDATE_ROWS})"

_SAVED_MODEL_PREDICTIONS = f"""(
    SELECT 'saved' AS model, label, truth, scores[label_no] > 0.5 AS said
    FROM {REVIEWED_LABELS_LONG} JOIN {text_scores("reviewed_stores")} USING (name, storetype)
)"""

EVALUATE_SAVED_MODEL = f"""
    SELECT coalesce(n_rows, 0) AS n_rows, cell_accuracy, weighted_precision, weighted_recall, weighted_f1
    FROM (SELECT 'saved' AS model)
    LEFT JOIN ({multilabel_metrics_sql(_SAVED_MODEL_PREDICTIONS, "model")}) USING (model)
"""

ENCODE_TOKENS_IN_CONTEXT = f"""
    WITH layer AS (
        SELECT any_value(w) AS w, list(vals[1:w] ORDER BY row_no) FILTER (row_no < 3 * w) AS matrices,
               any_value(vals) FILTER (row_no = 3 * w) AS places
        FROM (SELECT *, len(vals) // 14 AS w FROM model_weights WHERE tensor = 'projection')
    ),
    inputs AS (
        SELECT name, storetype, place, w, matrices,
               list_transform(range(w * place, w * (place + 1)), lambda i: encoding[i + 1] + places[i + 1]) AS x
        FROM (SELECT *, unnest(range(list_sum(attention_mask)::BIGINT)) AS place FROM {_token_windows_sql(_CANDIDATES)}), layer
    ),
    tokens AS (
        SELECT name, storetype, place, x, qkv[1:w] AS q, qkv[w + 1:2 * w] AS k, qkv[2 * w + 1:3 * w] AS v
        FROM (SELECT *, list_transform(matrices, lambda one: 4 * list_dot_product(one, x)) AS qkv FROM inputs)
    ),
    attended AS (
        SELECT name, storetype, own.place, own.x,
               list(exp(list_dot_product(own.q, other.k) / sqrt(len(own.q))) ORDER BY other.place) AS weights,
               list(other.v ORDER BY other.place) AS offers
        FROM tokens AS own JOIN tokens AS other USING (name, storetype)
        GROUP BY ALL
    ),
    states AS (
        SELECT name, storetype, place,
               list_transform(x, lambda number, i:
                   number + list_dot_product(weights, list_transform(offers, lambda one: one[i])) / list_sum(weights)
               ) AS state
        FROM attended
    )
    SELECT name, storetype, count(*)::INTEGER AS n_tokens, flatten(list(state ORDER BY place)) AS states
    FROM states
    GROUP BY name, storetype
"""
