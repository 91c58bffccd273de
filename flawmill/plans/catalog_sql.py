"""DuckDB SQL versions of the catalog queries that do not need an archive reader."""

from flawmill.plans.intake_sql import SAMPLES

IS_DEPRECATED = "starts_with(upper(ltrim(coalesce(title, ''), ' ')), 'DEPRECATED:')"

SEARCH_TEXT = r"""trim(regexp_replace(
    concat_ws(' ', 'CWE-' || weakness_id, regexp_replace(title, '(?i)^[ \t\n\v\f\r]*DEPRECATED:', ''),
              description, extended_description, potential_mitigations),
    '[ \t\n\v\f\r]+', ' ', 'g'), ' ')"""

SILVER_TRANSFORM = f"""
SELECT * EXCLUDE (content_history_last_modified, source_version_id, ingested_at_utc), {SEARCH_TEXT} AS search_text
FROM weakness_bronze WHERE NOT {IS_DEPRECATED}"""

SILVER_AUDIT = f"""
SELECT catalog_id, count(*) AS bronze_count, count(live) AS silver_count, count_if(stale)::BIGINT AS deprecated_rows,
       count_if(blank)::BIGINT AS empty_search_text
FROM (SELECT catalog_id, nullif(NOT {IS_DEPRECATED}, false) AS live, live IS NOT NULL AND {IS_DEPRECATED} AS stale,
             live IS NOT NULL AND {SEARCH_TEXT} = '' AS blank
      FROM weakness_bronze)
GROUP BY catalog_id"""

_LIST_ITEMS = """
WITH lists AS (SELECT catalog_id, weakness_id, try(json_extract({column}, '$[*]')) AS items FROM weakness_bronze)
SELECT catalog_id, weakness_id, (place - 1)::INT AS pos, {fields}
FROM lists, unnest(items) WITH ORDINALITY AS entry(item, place)"""

WEAKNESS_ALTERNATE_TERMS = _LIST_ITEMS.format(
    column="alternative_terms",
    fields="item->>'$.term' AS term, item->>'$.description' AS description",
)

WEAKNESS_MITIGATIONS = _LIST_ITEMS.format(
    column="potential_mitigations",
    fields="""item->>'$.mitigation_id' AS mitigation_id, item->>'$.phase' AS phase,
              item->>'$.strategy' AS strategy, item->>'$.description' AS description""",
)

WEAKNESS_DEMONSTRATIVE_EXAMPLES = _LIST_ITEMS.format(
    column="demonstrative_examples",
    fields="""item->>'$.example_id' AS example_id, item->>'$.intro_text' AS intro_text,
              item->>'$.body_text' AS body_text, item->>'$.example_code' AS example_code""",
)

WEAKNESS_OBSERVED_EXAMPLES = _LIST_ITEMS.format(
    column="selected_observed_examples",
    fields="item->>'$.reference' AS reference, item->>'$.description' AS description, item->>'$.link' AS link",
)

WEAKNESS_MAPPING_NOTES = """
WITH parsed AS (
    SELECT catalog_id, weakness_id, try_cast(vulnerability_mapping_notes AS JSON) AS notes FROM weakness_bronze),
numbered AS (
    SELECT catalog_id, weakness_id, notes->>'$.usage' AS usage, notes->>'$.rationale' AS rationale,
           notes->>'$.comments' AS comments, json_extract(notes, '$.reasons[*]') AS reasons,
           unnest(if(len(reasons) > 0, generate_series(1, len(reasons)), [0]))::INT AS reason_no
    FROM parsed WHERE coalesce(usage, rationale, comments, notes->>'$.reasons') IS NOT NULL)
SELECT catalog_id, weakness_id, reason_no, usage, rationale, comments,
       reasons[reason_no]->>'$.type' AS reason_type, reasons[reason_no]->>'$.value' AS reason_value
FROM numbered"""

DATASET_WEAKNESS_COVERAGE = f"""
WITH citations AS (FROM ({SAMPLES}) WHERE catalog_id IS NOT NULL AND weakness_id IS NOT NULL),
known AS (
    SELECT catalog_id, weakness_id, title, if({IS_DEPRECATED}, 'deprecated', 'active') AS status FROM weakness_bronze)
SELECT catalog_id, weakness_id, coalesce(status, 'unknown') AS catalog_status, title,
       count(line_id) AS samples, count(DISTINCT repo) AS repos
FROM known FULL JOIN citations USING (catalog_id, weakness_id) GROUP BY ALL"""
