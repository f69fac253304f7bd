"""DuckDB SQL stating the results of queries in ``jobs`` over the same tables
(registered as views named after them).  Tests run each statement and compare
it with the Spark query row for row.

``VALID_RECORDS`` is the shared start: distinct message positions whose value
is UTF-8 JSON with a string ``text`` and an object ``metadata`` of string
arrays, with the first values the statistics read.
"""

VALID_RECORDS = r"""
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages),
v AS (SELECT *, try(decode(value)) AS s FROM m),
j AS (SELECT *, CASE WHEN s IS NOT NULL AND json_valid(s) AND json_type(s::JSON) = 'OBJECT'
                     THEN s::JSON END AS js FROM v),
checked AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN s IS NULL THEN 'bad_utf8'
         WHEN js IS NULL THEN 'bad_json'
         WHEN coalesce(json_type(js, '$.text'), '') <> 'VARCHAR' THEN 'bad_text'
         WHEN coalesce(json_type(js, '$.metadata'), '') <> 'OBJECT'
           OR NOT (json_extract(js, '$.metadata')::VARCHAR = '{}'
                   OR regexp_full_match(regexp_replace(json_structure(json_extract(js, '$.metadata'))::VARCHAR,
                        '"(?:[^"\\]|\\.)*":\["(VARCHAR|NULL)"\]', '', 'g'), '\{,*\}'))
         THEN 'bad_metadata' END AS reason
  FROM j),
recs AS (
  SELECT topic, "partition", "offset", key, "timestamp",
         json_extract_string(js, '$.text') AS text,
         json_extract(js, '$.metadata') AS metadata,
         json_extract_string(js, '$.metadata."resourceName"[0]') AS resource_name,
         json_extract_string(js, '$.metadata."Author"[0]') AS author,
         json_extract_string(js, '$.metadata."date"[0]') AS date_raw,
         json_extract_string(js, '$.metadata."dc:format"[0]') AS doc_format,
         json_extract_string(js, '$.metadata."Content-Type"[0]') AS content_type
  FROM checked WHERE reason IS NULL),
info AS (
  SELECT *,
    CASE WHEN date_raw IS NULL THEN 0
         WHEN regexp_full_match(date_raw, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?(Z|[+-](0\d|1[0-8])(:?[0-5]\d)?)')
         THEN CAST(year(try_cast(substr(date_raw, 1, 10) AS DATE)) AS INTEGER) END AS doc_year,
    CASE WHEN text = '' THEN ['']
         WHEN trim(text, ' ' || chr(10)) = '' THEN CAST([] AS VARCHAR[])
         ELSE regexp_split_to_array(rtrim(text, ' ' || chr(10)), '[ \n]') END AS tokens
  FROM recs)
"""

VALIDATION_REASONS = """
SELECT "partition", "offset", reason IS NULL AS valid, reason FROM checked
"""

DOCUMENT_COUNT = "SELECT count(*) AS n FROM info"

DOCUMENTS_PER_NAME = "SELECT resource_name, count(*) AS n FROM info GROUP BY ALL"
DOCUMENTS_PER_AUTHOR = "SELECT author, count(*) AS n FROM info GROUP BY ALL"
DOCUMENTS_PER_FORMAT = "SELECT doc_format, count(*) AS n FROM info GROUP BY ALL"
DOCUMENTS_PER_YEAR = "SELECT doc_year, count(*) AS n FROM info GROUP BY ALL"
DOCUMENTS_PER_AUTHOR_VALUE = "SELECT author AS value, count(*) AS n FROM info GROUP BY ALL"
DOCUMENTS_PER_AUTHOR_AND_YEAR = "SELECT author, doc_year, count(*) AS n FROM info GROUP BY ALL"
DOCUMENTS_PER_MEDIA_TYPE = """
SELECT lower(trim(split_part(content_type, ';', 1))) AS media_type, count(*) AS n FROM info GROUP BY ALL
"""

ALL_STATISTICS = """
SELECT 'doc_count' AS stat, NULL::VARCHAR AS group_key, count(*) AS n FROM info
UNION ALL SELECT 'name', resource_name, count(*) FROM info GROUP BY 2
UNION ALL SELECT 'author', author, count(*) FROM info GROUP BY 2
UNION ALL SELECT 'year', CAST(doc_year AS VARCHAR), count(*) FROM info GROUP BY 2
UNION ALL SELECT 'format', doc_format, count(*) FROM info GROUP BY 2
"""

FIRST_AUTHOR = 'SELECT "partition", "offset", author AS value FROM info'
YEAR_PER_DOCUMENT = 'SELECT "partition", "offset", date_raw, doc_year FROM info'

WORD_COUNTS_PER_DOCUMENT = """
SELECT "partition", "offset", word, count(*) AS n
FROM (SELECT "partition", "offset", unnest(tokens) AS word FROM info) GROUP BY ALL
"""

CORPUS_WORD_COUNTS = """
SELECT word, count(*) AS n, count(DISTINCT ("partition", "offset")) AS n_docs
FROM (SELECT "partition", "offset", unnest(tokens) AS word FROM info) GROUP BY ALL
"""

DOCUMENT_LENGTHS = """
SELECT "partition", "offset", length(text) AS n_chars, len(tokens) AS n_tokens,
       len(list_filter(tokens, lambda x: x = '')) AS n_empty, len(list_distinct(tokens)) AS n_distinct
FROM info
"""

FIRST_DOCUMENT_WORDS = """
SELECT row_number() OVER (ORDER BY n, encode(word)) AS pos, word, n
FROM (SELECT word, count(*) AS n
      FROM (SELECT unnest(tokens) AS word
            FROM (SELECT tokens FROM info ORDER BY "partition", "offset" LIMIT 1))
      GROUP BY word)
"""

KEYWORD_MATCHES = """
SELECT "partition", "offset", key, resource_name,
       len(list_filter(tokens, lambda x: x IN ('Zada', 'zei,'))) AS hits
FROM info WHERE list_contains(tokens, 'Zada') AND list_contains(tokens, 'zei,')
"""

UNREADABLE_DATES = """
SELECT "partition", "offset", key, resource_name, date_raw FROM info
WHERE date_raw IS NOT NULL AND doc_year IS NULL
"""

METADATA_NAMES = """
SELECT name, count(*) AS n_docs,
       sum(json_array_length(metadata, '$."' || name || '"')) AS n_values,
       count(*) FILTER (WHERE json_array_length(metadata, '$."' || name || '"') >= 2) AS n_multi,
       count(*) FILTER (WHERE json_array_length(metadata, '$."' || name || '"') = 0) AS n_empty
FROM (SELECT "partition", "offset", unnest(json_keys(metadata)) AS name, metadata FROM info)
GROUP BY name
"""

CONSUMER_LAG = """
WITH pos AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages),
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset, count(*) AS total FROM pos GROUP BY ALL),
latest AS (SELECT group_id, "partition",
                  arg_max(committed_offset, (commit_time, committed_offset)) AS committed
           FROM consumer_commits GROUP BY ALL),
grid AS (SELECT g.group_id, g.auto_offset_reset, e.* FROM consumer_groups g, ends e)
SELECT grid.group_id, grid."partition", l.committed, grid.end_offset,
       grid.end_offset - l.committed AS lag,
       CASE WHEN l.committed IS NOT NULL
            THEN (SELECT count(*) FROM pos p WHERE p."partition" = grid."partition" AND p."offset" >= l.committed)
            WHEN grid.auto_offset_reset = 'earliest' THEN grid.total
            WHEN grid.auto_offset_reset = 'latest' THEN 0 END AS pending
FROM grid LEFT JOIN latest l ON l.group_id = grid.group_id AND l."partition" = grid."partition"
"""

RENDERED_RECORDS = """
SELECT "partition", "offset",
       text || ' ' || coalesce(array_to_string(flatten(list_transform(
           list_sort(json_keys(metadata)),
           lambda k: list_transform(CAST(json_extract(metadata, '$."' || k || '"') AS VARCHAR[]),
                                    lambda v: k || '=' || v))), ' '), '') AS rendered
FROM info
"""

DOCUMENT_TOKENS = 'SELECT "partition", "offset", tokens FROM info'

# Query name -> statement (VALID_RECORDS is prefixed where the statement reads it).
STATEMENTS = {
    "validate_messages": VALIDATION_REASONS,
    "doc_count": DOCUMENT_COUNT,
    "count_by_name": DOCUMENTS_PER_NAME,
    "count_by_author": DOCUMENTS_PER_AUTHOR,
    "count_by_format": DOCUMENTS_PER_FORMAT,
    "count_by_year": DOCUMENTS_PER_YEAR,
    "count_by_metadata_key": DOCUMENTS_PER_AUTHOR_VALUE,
    "count_by_author_year": DOCUMENTS_PER_AUTHOR_AND_YEAR,
    "count_by_content_type": DOCUMENTS_PER_MEDIA_TYPE,
    "batch_document_statistics": ALL_STATISTICS,
    "metadata_value": FIRST_AUTHOR,
    "doc_year": YEAR_PER_DOCUMENT,
    "word_counts_per_doc": WORD_COUNTS_PER_DOCUMENT,
    "corpus_word_counts": CORPUS_WORD_COUNTS,
    "tokens_per_doc": DOCUMENT_LENGTHS,
    "first_doc_words": FIRST_DOCUMENT_WORDS,
    "keyword_search": KEYWORD_MATCHES,
    "malformed_date_report": UNREADABLE_DATES,
    "metadata_key_inventory": METADATA_NAMES,
    "render_record": RENDERED_RECORDS,
    "tokenize": DOCUMENT_TOKENS,
}

STANDALONE = {"consumer_lag": CONSUMER_LAG}


def oracle_sql() -> dict[str, str]:
    """Complete DuckDB statements per query name."""
    out = {name: VALID_RECORDS + sql for name, sql in STATEMENTS.items()}
    out.update(STANDALONE)
    return out
