"""DuckDB SQL for the exact search plans. Every pair of query and index entry is scored by brute force."""

from flawmill.plans.catalog_sql import SILVER_TRANSFORM
from flawmill.plans.intake_sql import SAMPLES

_SEARCH_QUERIES = "SELECT request_id, catalog_id, query_text FROM editor_requests WHERE route = 'search'"
_RANK = "(row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, weakness_id))::INT AS rank"


def _words(text_column: str) -> str:
    return f"[lower(w) FOR w IN regexp_extract_all({text_column}, '[A-Za-z0-9]+')]"


def _embeddings_sql(source_sql: str, key_columns: str, text_column: str) -> str:
    return f"""
    WITH occurrences AS (SELECT {key_columns}, unnest({_words(text_column)}) AS word FROM ({source_sql})),
    numbers AS (
        SELECT {key_columns}, generate_subscripts(weights, 1) AS axis, unnest(weights) AS x
        FROM occurrences JOIN model_weights ON weight_kind = 'word' AND weight_name = word),
    sums AS (SELECT {key_columns}, axis, sum(x) AS x FROM numbers GROUP BY ALL),
    vectors AS (SELECT {key_columns}, list(x ORDER BY axis) AS xs, sqrt(sum(x * x)) AS norm FROM sums GROUP BY ALL)
    SELECT {key_columns}, [x / norm FOR x IN xs] AS embedding FROM vectors WHERE norm > 0"""


_INDEX = f"""
SELECT *, {_words("search_text")} AS words
FROM ({SILVER_TRANSFORM}) LEFT JOIN ({_embeddings_sql(SILVER_TRANSFORM, "catalog_id, weakness_id", "search_text")})
     USING (catalog_id, weakness_id)"""


def vector_hits_sql(queries_sql: str, k: int, condition: str = "true") -> str:
    return f"""
    WITH pairs AS (
        SELECT request_id, catalog_id, weakness_id, list_dot_product(q.embedding, e.embedding) AS score
        FROM ({_embeddings_sql(queries_sql, "request_id, catalog_id", "query_text")}) q JOIN ({_INDEX}) e USING (catalog_id)
        WHERE e.embedding IS NOT NULL AND {condition})
    SELECT *, {_RANK} FROM pairs QUALIFY rank <= {k}"""


def _keyword_hits_sql(queries_sql: str, k: int, condition: str = "true") -> str:
    return f"""
    WITH entries AS (
        SELECT *, len(words) AS size, count(*) OVER whole AS total, avg(len(words)) OVER whole AS mean_size
        FROM ({_INDEX}) WINDOW whole AS (PARTITION BY catalog_id)),
    postings AS (
        SELECT catalog_id, weakness_id, size, total, mean_size, {condition} AS allowed, word, count(*) AS f,
               count(*) OVER (PARTITION BY catalog_id, word) AS n
        FROM entries, unnest(words) AS each(word) GROUP BY 1, 2, 3, 4, 5, 6, 7),
    asked AS (SELECT DISTINCT request_id, catalog_id, unnest({_words("query_text")}) AS word FROM ({queries_sql})),
    pairs AS (
        SELECT request_id, catalog_id, weakness_id,
               sum(ln(1 + (total - n + 0.5) / (n + 0.5))
                   * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * size / mean_size))) AS score
        FROM asked JOIN postings USING (catalog_id, word) WHERE allowed GROUP BY ALL)
    SELECT *, {_RANK} FROM pairs QUALIFY rank <= {k}"""


def _hybrid_hits_sql(queries_sql: str, k: int, condition: str = "true") -> str:
    return f"""
    WITH rankings AS (({vector_hits_sql(queries_sql, 50, condition)}) UNION ALL ({_keyword_hits_sql(queries_sql, 50, condition)})),
    fused AS (SELECT request_id, catalog_id, weakness_id, sum(1 / (60 + rank)) AS score FROM rankings GROUP BY ALL)
    SELECT *, {_RANK} FROM fused QUALIFY rank <= {k}"""


def _display_hits_sql(hits_sql: str, columns: str) -> str:
    return f"SELECT request_id, rank, {columns} FROM ({hits_sql}) JOIN ({SILVER_TRANSFORM}) USING (catalog_id, weakness_id)"


def contexts(queries_sql: str) -> str:
    labels = [
        "Weakness Id",
        "Title",
        "Description",
        "Extended Description",
        "Alternative Terms",
        "Potential Mitigations",
        "Likelihood Of Exploit",
        "Demonstrative Examples",
        "Selected Observed Examples",
        "Vulnerability Mapping Notes",
    ]
    lines = ", ".join(
        rf"if(regexp_matches({column}, '[^\pZ\t-\r\x1c-\x1f\x85]'), '- {label}: ' || {column} || chr(10), '')"
        for label in labels
        for column in [label.lower().replace(" ", "_")]
    )
    section = (
        f"concat('**Document ', rank, ':**', chr(10), {lines}, chr(10)) AS section"
    )
    return f"""
    SELECT request_id, coalesce(list(weakness_id ORDER BY rank) FILTER (rank > 0), []) AS weakness_ids,
           concat('### Related CWE Information', chr(10), chr(10), string_agg(section, '' ORDER BY rank)) AS context
    FROM ({queries_sql}) LEFT JOIN ({_display_hits_sql(vector_hits_sql(queries_sql, 10), f"weakness_id, {section}")}) USING (request_id)
    GROUP BY request_id"""


SEARCH_INDEX_BUILD = f"""
SELECT catalog_id, weakness_id, title, description, extended_description, len(words) AS word_count,
       len(list_distinct(words)) AS distinct_words, embedding
FROM ({_INDEX})"""

VECTOR_SEARCH = _display_hits_sql(
    vector_hits_sql(_SEARCH_QUERIES, 10), "weakness_id, score, title"
)

FILTERED_SEARCH = _display_hits_sql(
    vector_hits_sql(_SEARCH_QUERIES, 10, "likelihood_of_exploit = 'High'"),
    "weakness_id, score, title",
)

KEYWORD_SEARCH = _display_hits_sql(
    _keyword_hits_sql(_SEARCH_QUERIES, 10), "weakness_id, score"
)

HYBRID_SEARCH = _display_hits_sql(
    _hybrid_hits_sql(_SEARCH_QUERIES, 5),
    "weakness_id, score, title, description, extended_description, potential_mitigations, likelihood_of_exploit",
)

_HAS_CWE_ID = "regexp_matches(query_text, '(?i)CWE-[0-9]')"

ROUTED_SEARCH = _display_hits_sql(
    f"""
    SELECT request_id, catalog_id, regexp_extract(query_text, '(?i)CWE-([0-9]+)', 1) AS weakness_id, 1 AS rank,
           'id' AS search_mode
    FROM ({_SEARCH_QUERIES} AND {_HAS_CWE_ID})
    UNION ALL BY NAME
    SELECT *, 'hybrid' AS search_mode
    FROM ({_hybrid_hits_sql(f"{_SEARCH_QUERIES} AND NOT {_HAS_CWE_ID}", 10, "contains(title, 'DEPRECATED') IS NOT TRUE")})""",
    "search_mode, weakness_id, score, title, description",
)

RETRIEVAL_CONTEXT = f"SELECT request_id, len(weakness_ids)::INT AS hits, context FROM ({contexts(_SEARCH_QUERIES)})"

_EVALUATION_CASES = f"""
SELECT line_id AS request_id, catalog_id, weakness_id, summary AS query_text FROM ({SAMPLES})
WHERE catalog_id IS NOT NULL AND summary IS NOT NULL AND weakness_id IS NOT NULL"""

RETRIEVAL_EVALUATION = f"""
SELECT catalog_id, count(*) AS cases, count(*) FILTER (rank = 1) AS hits_at_1, count(rank) AS hits_at_10,
       avg(coalesce(1 / rank, 0)) AS mean_reciprocal_rank
FROM ({_EVALUATION_CASES}) LEFT JOIN ({vector_hits_sql(_EVALUATION_CASES, 10)}) USING (request_id, catalog_id, weakness_id) GROUP BY catalog_id"""
