"""DuckDB reference SQL for the tags that :mod:`shelftag.plans.tagging` publishes with the warehouse's model."""

from shelftag.plans.scoring_sql import SCORE_CANDIDATE_STORES
from shelftag.plans.shared_sql import render_per_label

TAG_STORES_WITH_SAVED_MODEL = f"""
    WITH own AS (
        SELECT * FROM ({SCORE_CANDIDATE_STORES})
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY name, storetype) = 1
    ),
    sim AS (
        SELECT id, min([coalesce(name, ''), coalesce(storetype, '')]) AS texts,
               {render_per_label("max(score_{key}) FILTER (NOT isnan(score_{key})) AS sim_{key}")}
        FROM model_scores WHERE model = 'sim'
        GROUP BY id
    )
    SELECT id, coalesce(name, texts[1]) AS name, coalesce(storetype, texts[2]) AS storetype,
           {render_per_label("if(score_{key} + sim_{key} > 1, 1, 0) AS pred_{key}")}
    FROM own FULL JOIN sim USING (id)
"""
