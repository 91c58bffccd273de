"""DuckDB SQL implementation of the pretrained detector and its attributions, from tokenisation to gradients."""

from flawmill.models.language import SYSTEM_MESSAGE
from flawmill.plans.intake_sql import SAMPLES, SCRIPT_INTAKE
from flawmill.plans.search_sql import contexts, vector_hits_sql

_SCRIPTS = f"SELECT request_id, code FROM ({SCRIPT_INTAKE}) WHERE reject_reason IS NULL"


def _tokens(scripts_query: str) -> str:
    return rf"""
    WITH RECURSIVE sources AS ({scripts_query}),
    lists AS (SELECT request_id, regexp_extract_all(code, '[A-Za-z0-9_]+|[^ \t\n\v\f\r]') AS found FROM sources),
    units AS (SELECT request_id, generate_subscripts(found, 1) AS place, unnest(found) AS unit FROM lists),
    cuts(unit, rest, pieces) AS (
        SELECT DISTINCT unit, unit, []::VARCHAR[] FROM units
        UNION ALL
        SELECT unit, '##' || rest[max(length(weight_name)) + 1:], list_append(pieces, max(weight_name))
        FROM cuts JOIN model_weights
          ON weight_kind = 'token' AND starts_with(rest, weight_name) AND (pieces = [] OR length(weight_name) > 2)
        GROUP BY unit, rest, pieces),
    sequences AS (
        SELECT request_id, flatten(list(coalesce(pieces, ['<unk>']) ORDER BY place))[:510] AS pieces
        FROM units LEFT JOIN (FROM cuts WHERE rest = '##') USING (unit) GROUP BY request_id)
    SELECT request_id, (generate_subscripts(framed, 1) - 1)::INT AS pos, unnest(framed) AS token
    FROM (SELECT request_id, ['<s>'] || coalesce(pieces, []) || ['</s>'] AS framed
          FROM sources LEFT JOIN sequences USING (request_id))"""


def _weights_sql(kind: str, name: str) -> str:
    return f"(SELECT weights FROM model_weights WHERE weight_kind = '{kind}' AND weight_name = '{name}')"


def _interpolated_dot_product_sql(vector: str) -> str:
    return f"(list_dot_product(start, {vector}) + factor * list_dot_product(moved.travel, {vector}))"


def _attention_sql(
    scripts_query: str,
    baseline: str = "[0.0 FOR x IN t.weights]",
    factors: str = "[1.0]",
) -> str:
    """Build SQL for attention per head and position, interpolating embeddings from ``baseline`` by ``factors``."""
    return f"""
    WITH placed AS (
        SELECT request_id, pos, token, t.weights AS e, p.weights AS place, {baseline} AS b
        FROM ({_tokens(scripts_query)})
        JOIN model_weights t ON t.weight_kind = 'token' AND t.weight_name = token
        JOIN model_weights p ON p.weight_kind = 'position' AND p.weight_name = pos::VARCHAR),
    moved AS MATERIALIZED (
        SELECT request_id, pos, token, [v[1] + v[2] FOR v IN list_zip(b, place)] AS start,
               [v[1] - v[2] FOR v IN list_zip(e, b)] AS travel
        FROM placed)
    SELECT request_id, pos, token, factor, if(factor = 0, travel, NULL) AS travel, h.weight_name AS head,
           {_interpolated_dot_product_sql(_weights_sql("class", "0"))} AS safe, {_interpolated_dot_product_sql(_weights_sql("class", "1"))} AS vulnerable,
           exp({_interpolated_dot_product_sql("h.weights")}) AS mass, mass / sum(mass) OVER (PARTITION BY request_id, factor, head) AS share
    FROM moved, (SELECT unnest({factors}) AS factor), model_weights h WHERE h.weight_kind = 'head'"""


def _verdicts_sql(scripts_query: str) -> str:
    return f"""
    WITH logits AS (
        SELECT request_id, sum(share * safe) / 4 AS logit_safe, sum(share * vulnerable) / 4 AS logit_vulnerable
        FROM ({_attention_sql(scripts_query)}) GROUP BY request_id)
    SELECT request_id, if(logit_vulnerable > logit_safe, 'VULNERABLE', 'SAFE') AS prediction,
           exp(logit_vulnerable) / (exp(logit_safe) + exp(logit_vulnerable)) AS vulnerability_prob,
           greatest(vulnerability_prob, 1 - vulnerability_prob) AS confidence, logit_safe, logit_vulnerable
    FROM logits"""


def _gradient_norms_sql(attention_query: str, multiplier: str) -> str:
    """Build SQL for the L2 norm of each position's mean loss gradient, scaled element-wise by ``multiplier`` first."""
    return f"""
    WITH pooled AS (
        SELECT request_id, pos, token, travel, head, share, vulnerable - safe AS evidence,
               sum(share * evidence) OVER (PARTITION BY request_id, factor, head) AS head_margin,
               sum(share * evidence) OVER (PARTITION BY request_id, factor) / 4 AS margin
        FROM ({attention_query})),
    sloped AS (SELECT *, 1 / (1 + exp(-margin)) AS p, -p / (1 + exp(margin)) / (p + 1e-8) AS slope FROM pooled),
    by_head AS (
        SELECT request_id, pos, token, head, any_value(travel) AS travel, avg(slope * share) / 4 AS direct,
               avg(slope * share * (evidence - head_margin)) / 4 AS indirect
        FROM sloped GROUP BY ALL),
    by_axis AS (
        SELECT request_id, pos, token, axis,
               sum((direct * ({_weights_sql("class", "1")}[axis] - {_weights_sql("class", "0")}[axis]) + indirect * weights[axis])
                   * {multiplier}) AS gradient
        FROM by_head JOIN model_weights ON weight_kind = 'head' AND weight_name = head,
             generate_series(1, 16) AS each(axis)
        GROUP BY 1, 2, 3, 4)
    SELECT request_id, pos, token, sqrt(sum(gradient * gradient)) AS score FROM by_axis GROUP BY ALL"""


def _integrated_gradients_sql(baseline: str) -> str:
    return _gradient_norms_sql(
        _attention_sql(_SCRIPTS, baseline, "[k / 20 FOR k IN range(20)]"),
        "travel[axis]",
    )


def _normalized_scores_sql(scores_query: str) -> str:
    return f"""
    SELECT *, coalesce((score - min(score) OVER script) / nullif(max(score) OVER script - min(score) OVER script, 0), 1)
              AS normalized
    FROM ({scores_query}) WINDOW script AS (PARTITION BY request_id)"""


TOKENIZE_SCRIPTS = _tokens(_SCRIPTS)

SCORE_SCRIPTS = _verdicts_sql(_SCRIPTS)

ATTENTION_SCORES = _normalized_scores_sql(
    f"SELECT request_id, pos, token, avg(share) AS score FROM ({_attention_sql(_SCRIPTS)}) GROUP BY ALL"
)

GRADIENT_SALIENCY = _normalized_scores_sql(
    _gradient_norms_sql(_attention_sql(_SCRIPTS), "1")
)

INTEGRATED_GRADIENTS = _normalized_scores_sql(
    _integrated_gradients_sql("[0.0 FOR x IN t.weights]")
)

INTEGRATED_GRADIENTS_BASELINES = f"""
SELECT request_id, pos, token, masked.score AS mask_score, padded.score AS pad_score
FROM ({_integrated_gradients_sql(_weights_sql("token", "<mask>"))}) masked
JOIN ({_integrated_gradients_sql(_weights_sql("token", "<pad>"))}) padded USING (request_id, pos, token)"""

_POSITION_SCORES = f"""
SELECT request_id, pos, token, s.score AS saliency, i.score AS ig, a.score AS attention,
       (i.normalized + a.normalized) / 2 AS blend
FROM ({GRADIENT_SALIENCY}) s JOIN ({INTEGRATED_GRADIENTS}) i USING (request_id, pos, token)
     JOIN ({ATTENTION_SCORES}) a USING (request_id, pos, token)"""

_METHOD_SCORES = f"""
SELECT 'saliency' AS method, * FROM ({GRADIENT_SALIENCY})
UNION ALL SELECT 'ig', * FROM ({INTEGRATED_GRADIENTS})
UNION ALL SELECT 'attention', * FROM ({ATTENTION_SCORES})"""

_CLEANED_TOKEN = "if(token IN ('<s>', '</s>'), '', lower(replace(token, '##', '')))"

TOKEN_IMPORTANCE = f"""
WITH relative AS (
    SELECT request_id, {_CLEANED_TOKEN} AS word,
           coalesce(blend / nullif(max(blend) OVER (PARTITION BY request_id), 0), 0) AS share
    FROM ({_POSITION_SCORES}))
SELECT request_id, word AS token, max(share) AS importance,
       CASE WHEN importance > 0.4 THEN 'critical' WHEN importance > 0.25 THEN 'medium' ELSE 'low' END AS band
FROM relative WHERE length(word) > 1 GROUP BY 1, 2"""

TOKEN_RISK_PROFILE = f"""
SELECT token, prediction, count(*) AS scripts, count(*) FILTER (band = 'critical') AS critical_scripts,
       avg(importance) AS mean_importance, max(importance) AS max_importance
FROM ({TOKEN_IMPORTANCE}) JOIN ({SCORE_SCRIPTS}) USING (request_id) GROUP BY ALL"""

HIGHLIGHT_CODE = rf"""
WITH runs AS (
    SELECT request_id, generate_subscripts(found, 1) AS place, unnest(found) AS run
    FROM (SELECT request_id, [''] || regexp_extract_all(code, '(?s)[\pL\pN_]+|.') AS found FROM ({_SCRIPTS}))),
marked AS (
    SELECT runs.request_id, place, band,
           coalesce('<span style="background-color: #'
                        || MAP(['critical', 'medium', 'low'], ['ff6b6b', 'ffa94d', '51cf66'])[band]
                        || '; color: white; font-weight: bold; padding: 2px 4px; border-radius: 2px;">'
                        || run || '</span>',
                    MAP(['&', '<', '>', '"', ''''], ['&amp;', '&lt;', '&gt;', '&quot;', '&#x27;'])[run], run) AS markup
    FROM runs LEFT JOIN ({TOKEN_IMPORTANCE}) t ON t.request_id = runs.request_id AND t.token = lower(run))
SELECT request_id, string_agg(markup, '' ORDER BY place) AS html, count(band) AS spans
FROM marked GROUP BY request_id"""

TOP_TOKENS = f"""
SELECT request_id, method, (row_number() OVER (PARTITION BY request_id, method ORDER BY score DESC, pos))::INT AS rank,
       pos, token, score
FROM ({_METHOD_SCORES}) QUALIFY rank <= 10"""

TOP_TOKEN_OVERLAP = f"""
WITH leaders AS (
    SELECT request_id, token, bool_or(method = 'saliency') AS s, bool_or(method = 'ig') AS i,
           bool_or(method = 'attention') AS a
    FROM ({TOP_TOKENS}) WHERE rank <= 5 GROUP BY ALL)
SELECT request_id, count_if(s AND i)::INT AS saliency_ig, count_if(s AND a)::INT AS saliency_attention,
       count_if(i AND a)::INT AS ig_attention, count_if(s AND i AND a)::INT AS all_three, 5 AS k
FROM leaders GROUP BY request_id"""

SCORE_HISTOGRAM = f"""
SELECT request_id, method, least(floor(20 * normalized), 19)::INT + 1 AS bin, count(*) AS tokens
FROM ({_METHOD_SCORES}) GROUP BY ALL"""

_METHODS = ["saliency", "ig", "attention"]

_AVERAGE_RANKS = ", ".join(
    f"rank() OVER (PARTITION BY request_id ORDER BY {m}) "
    f"+ (count(*) OVER (PARTITION BY request_id, {m}) - 1) / 2 AS {m}_rank"
    for m in _METHODS
)

_TOP_TOKEN_AGGREGATES = ", ".join(
    f"first(token ORDER BY {m} DESC, pos) AS {m}_top_token, max({m}) AS {m}_top_score"
    for m in _METHODS
)

ATTRIBUTION_REPORT = f"""
WITH ranked AS (SELECT *, {_CLEANED_TOKEN} AS word, {_AVERAGE_RANKS} FROM ({_POSITION_SCORES})),
summary AS (
    SELECT request_id, count(*)::INT AS token_count,
           (count(DISTINCT word) FILTER (length(word) > 1))::INT AS important_tokens,
           avg(blend) AS mean_importance, {_TOP_TOKEN_AGGREGATES},
           if(token_count > 2, nullif((corr(saliency_rank, ig_rank) + corr(saliency_rank, attention_rank)
                                       + corr(ig_rank, attention_rank)) / 3, 'NaN'::DOUBLE), NULL) AS mean_spearman
    FROM ranked GROUP BY request_id)
SELECT request_id, prediction, vulnerability_prob, length(code) AS code_chars, summary.* EXCLUDE (request_id),
       CASE WHEN token_count = 2 THEN NULL WHEN mean_spearman > 0.7 THEN 'high' WHEN mean_spearman > 0.5 THEN 'medium'
            ELSE 'low' END AS consistency
FROM summary JOIN ({SCORE_SCRIPTS}) USING (request_id) JOIN ({_SCRIPTS}) USING (request_id)"""

_LABELLED_SAMPLES = f"""
SELECT line_id AS request_id, code, label, split FROM ({SAMPLES}) WHERE code IS NOT NULL AND label IN (0, 1)"""

DETECTOR_EVALUATION = f"""
SELECT coalesce(split, 'none') AS split,
       count(*) FILTER (prediction = 'VULNERABLE' AND label = 1) AS true_positives,
       count(*) FILTER (prediction = 'VULNERABLE' AND label = 0) AS false_positives,
       count(*) FILTER (prediction = 'SAFE' AND label = 0) AS true_negatives,
       count(*) FILTER (prediction = 'SAFE' AND label = 1) AS false_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS precision,
       true_positives / nullif(true_positives + false_negatives, 0) AS recall,
       2 * true_positives / nullif(2 * true_positives + false_positives + false_negatives, 0) AS f1,
       (true_positives + true_negatives) / count(*) AS accuracy
FROM ({_LABELLED_SAMPLES}) JOIN ({_verdicts_sql(_LABELLED_SAMPLES)}) USING (request_id) GROUP BY 1"""

_VERDICT_QUESTIONS = f"""
SELECT request_id, catalog_id, workspace_id, file_name, received_at, prediction, vulnerability_prob,
       if(prediction = 'VULNERABLE', 'Which CWE weaknesses does this code have, and how could they be exploited?',
          'Why is this code safe?') || chr(10) || code AS query_text
FROM ({_SCRIPTS}) JOIN ({SCORE_SCRIPTS}) USING (request_id) JOIN editor_requests USING (request_id)"""

EXPLANATION_PROMPTS = f"""
WITH judged AS MATERIALIZED ({_VERDICT_QUESTIONS})
SELECT request_id, prediction, query_text AS question, weakness_ids, '{SYSTEM_MESSAGE}' AS system_message,
       context || query_text AS user_message, 1024 AS max_tokens, 0.7::DOUBLE AS temperature
FROM judged JOIN ({contexts("FROM judged")}) USING (request_id)"""

RECURRING_WEAKNESSES = f"""
WITH flagged AS MATERIALIZED (FROM ({_VERDICT_QUESTIONS}) WHERE prediction = 'VULNERABLE')
SELECT workspace_id, catalog_id, weakness_id, title, count(*) AS findings, count(DISTINCT file_name) AS files,
       timezone('UTC', min(received_at)) AS first_seen, timezone('UTC', max(received_at)) AS last_seen,
       max(vulnerability_prob) AS max_vulnerability_prob
FROM flagged JOIN ({vector_hits_sql("FROM flagged", 1)}) USING (request_id, catalog_id)
     JOIN weakness_bronze USING (catalog_id, weakness_id)
GROUP BY ALL"""
