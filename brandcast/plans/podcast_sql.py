"""Expected results as SQL (DuckDB dialect) for the podcast jobs, over the input tables
registered as views named ``search_terms``, ``search_responses``,
``episode_responses`` and ``mention_patterns``.

Responses are classified with DuckDB's JSON functions rather than Spark's
VARIANT, so the two implementations check each other.
"""

# A non-null element that is not an object, or has a field of the wrong JSON type.
_EPISODE_ELEMENT_BAD = (
    "json_type(e) NOT IN ('OBJECT', 'NULL') OR (json_type(e) = 'OBJECT' AND ("
    " coalesce(json_type(e, '$.id'), 'NULL') NOT IN ('VARCHAR', 'NULL')"
    " OR coalesce(json_type(e, '$.name'), 'NULL') NOT IN ('VARCHAR', 'NULL')"
    " OR coalesce(json_type(e, '$.description'), 'NULL') NOT IN ('VARCHAR', 'NULL')"
    " OR coalesce(json_type(e, '$.release_date'), 'NULL') NOT IN ('VARCHAR', 'NULL')"
    " OR coalesce(json_type(e, '$.language'), 'NULL') NOT IN ('VARCHAR', 'NULL')"
    " OR coalesce(json_type(e, '$.type'), 'NULL') NOT IN ('VARCHAR', 'NULL')"
    " OR coalesce(json_type(e, '$.duration_ms'), 'NULL') NOT IN ('BIGINT', 'UBIGINT', 'NULL')"
    " OR coalesce(json_type(e, '$.explicit'), 'NULL') NOT IN ('BOOLEAN', 'NULL')))")

_SHOW_ELEMENT_BAD = (
    "json_type(e) NOT IN ('OBJECT', 'NULL') OR (json_type(e) = 'OBJECT' AND ("
    " coalesce(json_type(e, '$.id'), 'NULL') NOT IN ('VARCHAR', 'NULL')"
    " OR coalesce(json_type(e, '$.name'), 'NULL') NOT IN ('VARCHAR', 'NULL')"
    " OR coalesce(json_type(e, '$.description'), 'NULL') NOT IN ('VARCHAR', 'NULL')"
    " OR coalesce(json_type(e, '$.total_episodes'), 'NULL') NOT IN ('BIGINT', 'UBIGINT', 'NULL')))")


def _classified(table: str, items_path: str, container: str | None, element_bad: str) -> str:
    container_bad = (f"(json_type(body, '$.{container}') IS NOT NULL "
                     f"AND json_type(body, '$.{container}') <> 'OBJECT')") if container else "FALSE"
    return f"""
    SELECT *,
      CASE
        WHEN transport_error IS NOT NULL OR body IS NULL THEN 'transport_error'
        WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'malformed'
        WHEN json_type(body, '$.error') IS NOT NULL THEN 'api_error'
        WHEN {container_bad} THEN 'malformed'
        WHEN json_type(body, '{items_path}') NOT IN ('ARRAY', 'NULL') THEN 'malformed'
        WHEN json_type(body, '{items_path}') = 'ARRAY'
             AND list_bool_or(list_transform(CAST(json_extract(body, '{items_path}') AS JSON[]),
                                             lambda e: {element_bad})) THEN 'malformed'
        WHEN json_type(body, '{items_path}') IS NULL OR json_type(body, '{items_path}') = 'NULL'
             OR json_array_length(body, '{items_path}') = 0 THEN 'empty'
        ELSE 'ok'
      END AS status
    FROM (SELECT DISTINCT ON (request_id, attempt) * FROM {table})"""


SEARCH_CLASSIFIED = _classified("search_responses", "$.shows.items", "shows", _SHOW_ELEMENT_BAD)
EPISODE_CLASSIFIED = _classified("episode_responses", "$.items", None, _EPISODE_ELEMENT_BAD)

_MESSAGE = ("CASE WHEN status = 'api_error' THEN json_extract_string(body, '$.error.message') "
            "WHEN status = 'transport_error' THEN transport_error END")

SEARCH_RESPONSE_STATUS = f"""
SELECT request_id, attempt, status, {_MESSAGE} AS message FROM ({SEARCH_CLASSIFIED})
"""

EPISODE_RESPONSE_STATUS = f"""
SELECT request_id, attempt, status, {_MESSAGE} AS message FROM ({EPISODE_CLASSIFIED})
"""

SHOW_ITEMS = f"""
SELECT c.request_id, c.attempt, c.requested_at, c.term_id, CAST(i - 1 AS BIGINT) AS item_index,
       json_extract_string(e, '$.id') AS id, json_extract_string(e, '$.name') AS name,
       json_extract_string(e, '$.description') AS description,
       CAST(json_extract_string(e, '$.total_episodes') AS BIGINT) AS total_episodes
FROM ({SEARCH_CLASSIFIED}) c,
     LATERAL (SELECT unnest(range(1, CAST(json_array_length(c.body, '$.shows.items') AS BIGINT) + 1)) AS i) ix,
     LATERAL (SELECT json_extract(c.body, '$.shows.items[' || (i - 1) || ']') AS e) el
WHERE c.status = 'ok'
"""

EPISODE_ITEMS = f"""
SELECT c.request_id, c.attempt, c.requested_at, c.show_id, c.page_offset,
       CAST(i - 1 AS BIGINT) AS item_index,
       json_extract_string(e, '$.id') AS id, json_extract_string(e, '$.name') AS name,
       json_extract_string(e, '$.description') AS description,
       json_extract_string(e, '$.release_date') AS release_date,
       CAST(json_extract_string(e, '$.duration_ms') AS BIGINT) AS duration_ms,
       json_extract_string(e, '$.language') AS language,
       CAST(json_extract_string(e, '$.explicit') AS BOOLEAN) AS explicit,
       json_extract_string(e, '$.type') AS type
FROM ({EPISODE_CLASSIFIED}) c,
     LATERAL (SELECT unnest(range(1, CAST(json_array_length(c.body, '$.items') AS BIGINT) + 1)) AS i) ix,
     LATERAL (SELECT json_extract(c.body, '$.items[' || (i - 1) || ']') AS e) el
WHERE c.status = 'ok'
"""

FLATTEN_SHOW_ITEMS = f"""
SELECT request_id, attempt, item_index, id, name, description, total_episodes FROM ({SHOW_ITEMS})
"""

FLATTEN_EPISODE_ITEMS = f"""
SELECT request_id, attempt, show_id, item_index, id, name, description, release_date,
       duration_ms, language, explicit, type FROM ({EPISODE_ITEMS})
"""

_REAL_DATE = ("CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
              "THEN TRY_CAST(release_date AS DATE) END")

EPISODE_TABLE = f"""
SELECT id, name, description, {_REAL_DATE} AS release_date, duration_ms, language, explicit,
       type, show_id, requested_at AS fetched_at
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY requested_at DESC, attempt DESC,
                                   request_id DESC, item_index DESC) AS rn
      FROM ({EPISODE_ITEMS}) WHERE id IS NOT NULL)
WHERE rn = 1
"""

SHOW_TABLE = f"""
SELECT s.id, s.name, s.description, s.total_episodes, f.found_by, s.requested_at AS fetched_at
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY requested_at DESC, attempt DESC,
                                   request_id DESC, item_index DESC) AS rn
      FROM ({SHOW_ITEMS}) WHERE id IS NOT NULL) s
JOIN (SELECT id, COUNT(DISTINCT term_id) AS found_by FROM ({SHOW_ITEMS})
      WHERE id IS NOT NULL GROUP BY id) f USING (id)
WHERE rn = 1
"""

EPISODES_UPSERT = EPISODE_TABLE
SHOWS_UPSERT = SHOW_TABLE

_TAGGED = f"""
SELECT 'search' AS source, request_id, attempt, requested_at, status, {_MESSAGE} AS message
FROM ({SEARCH_CLASSIFIED})
UNION ALL
SELECT 'episodes', request_id, attempt, requested_at, status, {_MESSAGE} FROM ({EPISODE_CLASSIFIED})
"""

REJECTED_RESPONSES = f"""
SELECT * FROM ({_TAGGED}) WHERE status IN ('transport_error', 'api_error', 'malformed')
"""

FETCH_ERROR_SUMMARY = f"""
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, source, status,
       COUNT(*) AS responses, COUNT(DISTINCT request_id) AS requests
FROM ({_TAGGED}) GROUP BY ALL
"""

RETRY_OUTCOMES = f"""
SELECT source, request_id, MAX(attempt) AS attempts,
       arg_min(requested_at, attempt) AS first_at,
       arg_max(status, attempt) AS final_status,
       (arg_min(status, attempt) NOT IN ('ok', 'empty')
        AND arg_max(status, attempt) IN ('ok', 'empty')) AS recovered
FROM ({_TAGGED}) GROUP BY source, request_id
"""

RESPONSE_LOG_DUPLICATES = """
SELECT 'search' AS source, request_id, attempt, COUNT(*) AS copies FROM search_responses
GROUP BY request_id, attempt HAVING COUNT(*) >= 2
UNION ALL
SELECT 'episodes', request_id, attempt, COUNT(*) FROM episode_responses
GROUP BY request_id, attempt HAVING COUNT(*) >= 2
"""

SEARCH_TERM_HITS = f"""
SELECT t.term_id,
       COALESCE((SELECT COUNT(DISTINCT request_id) FROM ({SEARCH_CLASSIFIED}) c WHERE c.term_id = t.term_id), 0) AS requests,
       COALESCE((SELECT COUNT(*) FROM ({SEARCH_CLASSIFIED}) c WHERE c.term_id = t.term_id AND c.status = 'ok'), 0) AS ok_responses,
       COALESCE((SELECT COUNT(DISTINCT id) FROM ({SHOW_ITEMS}) s WHERE s.term_id = t.term_id), 0) AS shows_found,
       (SELECT MAX(requested_at) FROM ({SEARCH_CLASSIFIED}) c WHERE c.term_id = t.term_id AND c.status = 'ok') AS last_ok_at
FROM search_terms t
"""

SHOW_SEARCH_RANK = f"""
SELECT term_id, id AS show_id, COUNT(*) AS appearances, CAST(MIN(item_index) + 1 AS BIGINT) AS best_rank,
       AVG(item_index + 1) AS avg_rank
FROM ({SHOW_ITEMS}) WHERE id IS NOT NULL GROUP BY term_id, id
"""

SHOW_CONTRACT_VIOLATIONS = f"""
SELECT 'id' AS field, COUNT_IF(id IS NULL) AS missing FROM ({SHOW_ITEMS})
UNION ALL SELECT 'name', COUNT_IF(name IS NULL) FROM ({SHOW_ITEMS})
UNION ALL SELECT 'description', COUNT_IF(description IS NULL) FROM ({SHOW_ITEMS})
UNION ALL SELECT 'total_episodes', COUNT_IF(total_episodes IS NULL) FROM ({SHOW_ITEMS})
"""

EPISODE_CONTRACT_VIOLATIONS = " UNION ALL ".join(
    f"SELECT '{f}' AS field, COUNT_IF({f} IS NULL) AS missing, "
    + (f"COUNT_IF(release_date IS NOT NULL AND ({_REAL_DATE}) IS NULL)" if f == "release_date"
       else "CAST(0 AS BIGINT)")
    + f" AS invalid FROM ({EPISODE_ITEMS})"
    for f in ["id", "name", "description", "release_date", "duration_ms", "language",
              "explicit", "type"])

EPISODE_DURATION_STATS = f"""
SELECT show_id, COUNT(id) AS episodes, MIN(duration_ms) AS min_ms, MAX(duration_ms) AS max_ms,
       AVG(duration_ms) AS avg_ms,
       CASE WHEN COUNT(explicit) > 0 THEN COUNT_IF(explicit) / COUNT(explicit) END AS explicit_share
FROM ({EPISODE_TABLE}) GROUP BY show_id
"""

EPISODES_BY_RELEASE_MONTH = f"""
SELECT show_id, CAST(year(release_date) AS BIGINT) AS release_year,
       CAST(month(release_date) AS BIGINT) AS release_month, COUNT(id) AS episodes,
       CAST(COALESCE(SUM(duration_ms), 0) AS BIGINT) AS duration_ms
FROM ({EPISODE_TABLE}) WHERE release_date IS NOT NULL GROUP BY ALL
"""

LANGUAGE_MIX_BY_SHOW = f"""
SELECT show_id, language, COUNT(id) AS episodes,
       COUNT(id) / SUM(COUNT(id)) OVER (PARTITION BY show_id) AS share
FROM ({EPISODE_TABLE}) GROUP BY show_id, language
"""

SHOW_COVERAGE = f"""
SELECT s.id AS show_id, s.total_episodes, COALESCE(e.n, 0) AS episodes_found,
       CASE WHEN s.total_episodes <> 0 THEN COALESCE(e.n, 0) / s.total_episodes END AS coverage
FROM ({SHOW_TABLE}) s LEFT JOIN (SELECT show_id, COUNT(id) AS n FROM ({EPISODE_TABLE}) GROUP BY 1) e
  ON e.show_id = s.id
"""

MENTION_VIEW = f"""
SELECT * FROM ({EPISODE_TABLE})
WHERE regexp_matches(description, '(floricário|floricario)', 'i')
"""

EXACT_MENTIONS = f"""
SELECT id, name, description FROM ({EPISODE_TABLE}) WHERE contains(description, 'Floricário')
"""

BRAND_MENTIONS = f"""
SELECT e.id, p.pattern_id, p.brand
FROM ({EPISODE_TABLE}) e JOIN mention_patterns p
  ON p.active AND CASE WHEN p.ignore_case THEN regexp_matches(e.description, p.pattern, 'i')
                       ELSE regexp_matches(e.description, p.pattern) END
"""

MENTIONS_BY_BRAND = f"""
SELECT p.pattern_id, p.brand, COUNT(DISTINCT m.id) AS episodes, COUNT(DISTINCT e.show_id) AS shows
FROM mention_patterns p
LEFT JOIN ({BRAND_MENTIONS}) m ON m.pattern_id = p.pattern_id
LEFT JOIN ({EPISODE_TABLE}) e ON e.id = m.id
WHERE p.active GROUP BY p.pattern_id, p.brand
"""

MENTIONS_BY_BRAND_MONTH = f"""
SELECT m.brand, CAST(year(e.release_date) AS BIGINT) AS release_year,
       CAST(month(e.release_date) AS BIGINT) AS release_month, COUNT(DISTINCT e.id) AS episodes
FROM ({BRAND_MENTIONS}) m JOIN ({EPISODE_TABLE}) e ON e.id = m.id
WHERE e.release_date IS NOT NULL GROUP BY ALL
"""

DUPLICATE_DESCRIPTIONS = f"""
SELECT normal_form, list_sort(list(id)) AS ids, COUNT(*) AS episodes FROM (
    SELECT id, lower(regexp_replace(trim(description, E' \\t\\n\\r\\x0B\\x0C'), '\\s+', ' ', 'g')) AS normal_form
    FROM ({EPISODE_TABLE}) WHERE description IS NOT NULL)
WHERE normal_form <> '' GROUP BY normal_form HAVING COUNT(*) >= 2
"""

TOP_DESCRIPTION_WORDS = f"""
WITH w AS (
    SELECT lower(word) AS word FROM (
        SELECT unnest(regexp_extract_all(description, '[\\pL\\pN]+')) AS word FROM ({EPISODE_TABLE}))
), c AS (SELECT word, COUNT(*) AS occurrences FROM w GROUP BY word),
r AS (SELECT *, CAST(rank() OVER (ORDER BY occurrences DESC) AS BIGINT) AS rank FROM c)
SELECT word, occurrences, rank FROM r WHERE rank <= 20
"""

EPISODE_REQUEST_URLS = f"""
WITH t AS (
    SELECT id AS show_id,
           arg_max(total_episodes, (requested_at, attempt, request_id, item_index))
               FILTER (WHERE total_episodes IS NOT NULL) AS total_episodes
    FROM ({SHOW_ITEMS}) WHERE id IS NOT NULL GROUP BY id
), pages AS (
    SELECT show_id, CAST(unnest(range(0, greatest(COALESCE(total_episodes, 0), 1), 50)) AS BIGINT) AS page_offset
    FROM t
)
SELECT show_id, page_offset,
       'https://api.example-audio.test/v1/shows/' || show_id || '/episodes?market=BR&offset='
       || page_offset || '&limit=50' AS url
FROM pages
"""

MISSING_EPISODE_PAGES = f"""
WITH expected AS (SELECT show_id, page_offset FROM ({EPISODE_REQUEST_URLS})),
tried AS (
    SELECT show_id, page_offset, COUNT(*) AS attempts,
           bool_or(status IN ('ok', 'empty')) AS fetched,
           arg_max(status, (requested_at, attempt)) AS last_status
    FROM ({EPISODE_CLASSIFIED}) GROUP BY show_id, page_offset
)
SELECT x.show_id, x.page_offset, COALESCE(t.attempts, 0) AS attempts, t.last_status
FROM expected x LEFT JOIN tried t USING (show_id, page_offset)
WHERE NOT COALESCE(t.fetched, FALSE)
"""

_FINAL_BY_REQUEST = "QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt DESC) = 1"


def _items_of(classified: str, path: str, fields: dict[str, str]) -> str:
    """Items of the ok rows of a classified response query."""
    cols = ", ".join(
        (f"CAST(json_extract_string(e, '$.{f}') AS {t}) AS {f}" if t != "VARCHAR"
         else f"json_extract_string(e, '$.{f}') AS {f}") for f, t in fields.items())
    return f"""
    SELECT c.*, CAST(i - 1 AS BIGINT) AS item_index, {cols}
    FROM ({classified}) c,
         LATERAL (SELECT unnest(range(1, CAST(json_array_length(c.body, '{path}') AS BIGINT) + 1)) AS i) ix,
         LATERAL (SELECT json_extract(c.body, '{path}[' || (i - 1) || ']') AS e) el
    WHERE c.status = 'ok'"""


_EPISODE_FIELDS = {"id": "VARCHAR", "name": "VARCHAR", "description": "VARCHAR",
                   "release_date": "VARCHAR", "duration_ms": "BIGINT", "language": "VARCHAR",
                   "explicit": "BOOLEAN", "type": "VARCHAR"}
_SHOW_FIELDS = {"id": "VARCHAR", "name": "VARCHAR", "description": "VARCHAR",
                "total_episodes": "BIGINT"}


def _strict_checks(classified: str, path: str, fields: dict[str, str], dates: bool) -> str:
    final = f"SELECT * FROM ({classified}) {_FINAL_BY_REQUEST}"
    items = _items_of(final, path, fields)
    parts = [f"SELECT '{s}' AS \"check\", COUNT_IF(status = '{s}') AS count FROM ({final})"
             for s in ("transport_error", "api_error", "malformed", "empty")]
    parts += [f"SELECT 'missing:{f}', COUNT_IF({f} IS NULL) FROM ({items})" for f in fields]
    if dates:
        parts.append(f"SELECT 'invalid:release_date', COUNT_IF(release_date IS NOT NULL AND "
                     f"({_REAL_DATE}) IS NULL) FROM ({items})")
    return "\nUNION ALL ".join(parts)


EPISODES_REFRESH = _strict_checks(EPISODE_CLASSIFIED, "$.items", _EPISODE_FIELDS, True)
SHOWS_REFRESH = _strict_checks(SEARCH_CLASSIFIED, "$.shows.items", _SHOW_FIELDS, False)

EPISODES_REFRESH_LENIENT = f"""
WITH final AS (
    SELECT * FROM ({EPISODE_CLASSIFIED})
    QUALIFY row_number() OVER (PARTITION BY show_id, page_offset
                               ORDER BY requested_at DESC, attempt DESC, request_id DESC) = 1
), items AS ({_items_of("SELECT * FROM final", "$.items", _EPISODE_FIELDS)})
SELECT id, name, description, {_REAL_DATE} AS release_date, duration_ms, language, explicit, type
FROM items WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY requested_at DESC, attempt DESC,
                           request_id DESC, item_index DESC) = 1
"""

_VERSION_FIELDS = ["name", "description", "release_date", "duration_ms", "language", "explicit",
                   "type"]

EPISODE_CHANGE_HISTORY = f"""
WITH items AS (SELECT * FROM ({EPISODE_ITEMS}) WHERE id IS NOT NULL),
marked AS (
    SELECT *, row_number() OVER w AS pos,
           {", ".join(f"lag({f}) OVER w AS prev_{f}" for f in _VERSION_FIELDS)}
    FROM items
    WINDOW w AS (PARTITION BY id ORDER BY requested_at, attempt, request_id, item_index)
), starts AS (
    SELECT * FROM marked
    WHERE pos = 1 OR NOT ({" AND ".join(f"{f} IS NOT DISTINCT FROM prev_{f}" for f in _VERSION_FIELDS)})
)
SELECT id, row_number() OVER w AS version, requested_at AS valid_from,
       lead(requested_at) OVER w AS valid_to, name, description
FROM starts
WINDOW w AS (PARTITION BY id ORDER BY requested_at, attempt, request_id, item_index)
"""

EPISODES_CSV_ROUND_TRIP = f"""
SELECT id, name, description, release_date, duration_ms, language, explicit, type
FROM ({EPISODE_TABLE})
"""

EPISODE_MENTIONS_HISTORY = f"""
SELECT h.id, h.version, p.pattern_id, p.brand, h.valid_from, h.valid_to
FROM ({EPISODE_CHANGE_HISTORY}) h JOIN mention_patterns p
  ON p.active AND CASE WHEN p.ignore_case THEN regexp_matches(h.description, p.pattern, 'i')
                       ELSE regexp_matches(h.description, p.pattern) END
"""

SHORT_EPISODE_PAGES = f"""
WITH totals AS (
    SELECT id AS show_id,
           arg_max(total_episodes, (requested_at, attempt, request_id, item_index))
               FILTER (WHERE total_episodes IS NOT NULL) AS total_episodes
    FROM ({SHOW_ITEMS}) WHERE id IS NOT NULL GROUP BY id
), pages AS (
    SELECT show_id, page_offset, requested_at,
           CAST(json_array_length(body, '$.items') AS BIGINT) AS items
    FROM ({EPISODE_CLASSIFIED}) WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY show_id, page_offset
                               ORDER BY requested_at DESC, attempt DESC, request_id DESC) = 1
)
SELECT p.show_id, p.page_offset, p.items,
       least(CAST(50 AS BIGINT), t.total_episodes - p.page_offset) AS expected_items,
       p.requested_at
FROM pages p JOIN totals t USING (show_id)
WHERE t.total_episodes IS NOT NULL AND p.items < least(50, t.total_episodes - p.page_offset)
"""
