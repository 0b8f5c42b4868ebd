"""DuckDB SQL equivalents of the profile queries.

DuckDB's JSON parser accepts trailing commas and NaN, so results only match for input without them.
"""

_VALIDATED_DOCS = """(
    WITH readable AS (
        SELECT *, CASE WHEN json_valid(json_str) THEN json_str END AS doc FROM profile_docs
    ), repeated AS (
        SELECT DISTINCT doc_no FROM readable, json_tree(doc) node
        GROUP BY doc_no, node.parent, node.key HAVING count(*) > 1
    )
    SELECT *,
        CASE
            WHEN json_str IS NULL THEN 'absent'
            WHEN doc IS NULL THEN 'malformed'
            WHEN doc_no IN (FROM repeated) THEN 'duplicate_key'
            ELSE 'valid'
        END AS verdict
    FROM readable
)"""


def _json_kind_sql(json_type: str) -> str:
    return f"""
        CASE {json_type}
            WHEN 'VARCHAR' THEN 'string'
            WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number'
            ELSE lower({json_type})
        END"""


def _extract_text_sql(path: str) -> str:
    return f"""
        if(
            json_type(doc, '{path}') IN ('OBJECT', 'ARRAY'),
            json_normalize(json_extract(doc, '{path}'))::VARCHAR,
            json_extract_string(doc, '{path}')
        )"""


VALID_PROFILES = f"""(
    SELECT *, {_extract_text_sql("$.user.name")} AS user_name, {_extract_text_sql("$.user.address.city")} AS city,
        {_extract_text_sql("$.status")} AS status, {_extract_text_sql("$.user.hobbies[0]")} AS first_hobby,
        {_extract_text_sql("$.tags[1]")} AS second_tag, {_extract_text_sql("$.user.email")} AS email,
        coalesce(email, 'No email provided') AS email_status,
        json_extract_string(doc, '$.user.age') AS age_text,
        CASE
            WHEN regexp_full_match(age_text, ' *[+-]?[0-9]+ *') THEN try_cast(age_text AS INTEGER)
            WHEN json_type(doc, '$.user.age') = 'DOUBLE'
                THEN try_cast(trunc(try_cast(age_text AS DOUBLE)) AS INTEGER)
        END AS user_age
    FROM {_VALIDATED_DOCS} WHERE verdict = 'valid'
)"""

_CURRENT_PROFILES = f"""(
    SELECT * FROM {VALID_PROFILES} WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_no DESC, doc_no DESC) = 1
)"""

JSON_VALIDATION = f"""
SELECT doc_no, id, verdict, if(verdict = 'valid', {_json_kind_sql("json_type(doc)")}, NULL) AS root_kind
FROM {_VALIDATED_DOCS}
"""

VARIANT_FIELDS = (
    f"SELECT doc_no, id, user_name, user_age, city, status FROM {VALID_PROFILES}"
)

VARIANT_ELEMENTS = f"SELECT doc_no, id, first_hobby, second_tag FROM {VALID_PROFILES}"

VARIANT_DEFAULT = f"SELECT doc_no, id, email_status FROM {VALID_PROFILES}"

PROFILE_FIELD_PRESENCE = f"""
SELECT doc_no, id,
    CASE coalesce(json_type(doc, '$.user.email'), 'missing')
        WHEN 'missing' THEN 'missing'
        WHEN 'NULL' THEN 'json_null'
        WHEN 'VARCHAR' THEN if(email = '', 'empty', 'given')
        ELSE 'other'
    END AS email_state
FROM {VALID_PROFILES}
"""

PROFILE_PATH_CENSUS = f"""
WITH RECURSIVE nodes AS (
    SELECT doc_no, batch_no, '$' AS path, doc::JSON AS node FROM {VALID_PROFILES}
    UNION ALL
    SELECT doc_no, batch_no,
        nodes.path || CASE
            WHEN json_type(node) = 'ARRAY' THEN '[*]'
            WHEN regexp_full_match(child.key, '[A-Za-z0-9_]+') THEN '.' || child.key
            ELSE '[''' || child.key || ''']'
        END,
        coalesce(child.value, 'null'::JSON)
    FROM nodes, json_each(node) child WHERE json_type(node) IN ('OBJECT', 'ARRAY')
)
SELECT path, {_json_kind_sql("json_type(node)")} AS kind, count(*) AS occurrences,
    count(DISTINCT doc_no) AS documents, min(batch_no) AS first_batch
FROM nodes GROUP BY ALL
"""

PROFILE_LIST_COUNTS = f"""
WITH profiles AS {_CURRENT_PROFILES}, elements AS (
    SELECT id, 'tags' AS list_name, unnest(json_extract(doc, '$.tags[*]')) AS element FROM profiles
    UNION ALL
    SELECT id, 'hobbies', unnest(json_extract(doc, '$.user.hobbies[*]')) FROM profiles
)
SELECT list_name, json_extract_string(element, '$') AS entry, count(*) AS occurrences,
    count(DISTINCT id) AS profiles
FROM elements WHERE json_type(element) = 'VARCHAR' GROUP BY ALL
"""

PROFILE_CITY_SUMMARY = f"""
SELECT city, status, count(*) AS profiles, count(email) AS with_email, avg(user_age) AS mean_age
FROM {_CURRENT_PROFILES} GROUP BY ALL
"""

PROFILE_STATUS_CHANGES = f"""
SELECT doc_no, id, batch_no, lag(status) OVER history AS old_status, status AS new_status
FROM {VALID_PROFILES} WHERE id IS NOT NULL
WINDOW history AS (PARTITION BY id ORDER BY batch_no, doc_no)
QUALIFY row_number() OVER history > 1 AND old_status IS DISTINCT FROM new_status
"""

PROFILE_JOBS_JOIN = f"""
SELECT id, user_name, city, job FROM {_CURRENT_PROFILES} JOIN person_jobs ON name = user_name
"""

PROFILE_TABLE_LOAD = f"""
SELECT id, user_name, user_age, city, status, first_hobby, second_tag, email_status
FROM {VALID_PROFILES}
"""

TABLE_APPEND_RERUN = f"""
SELECT id, 2 * count(*) AS stored_rows,
    2 * count(*) FILTER (json_type(doc, '$.user.name') = 'VARCHAR') AS named_rows
FROM {VALID_PROFILES} GROUP BY id
"""

# Append summary without file counts, which depend on how Spark partitions the write.
RECORDS_PER_APPEND = f"""
SELECT batch_no, count(*) FILTER (verdict = 'valid') AS added_records,
    count(*) - added_records AS rejected_records,
    sum(added_records) OVER (ORDER BY batch_no)::BIGINT AS total_records
FROM {_VALIDATED_DOCS} GROUP BY batch_no
"""

TABLE_READ_AS_OF = f"""
SELECT id, batch_no, user_name, status FROM {VALID_PROFILES}
WHERE batch_no < (SELECT max(batch_no) FROM profile_docs)
"""

PROFILE_UPSERT_LATEST = (
    f"SELECT id, batch_no, doc_no, user_name, city, status FROM {_CURRENT_PROFILES}"
)

PROFILE_CAST_CHECK = f"""
SELECT doc_no, id,
    CASE WHEN age_text IS NULL THEN 'absent' WHEN user_age IS NULL THEN 'impossible' ELSE 'cast'
    END AS verdict, user_age
FROM {VALID_PROFILES}
"""

# Expected contents of the history table, regardless of file layout.
PROFILE_HISTORY = (
    f"SELECT doc_no, batch_no, id, user_name, status FROM {VALID_PROFILES} history"
)

PROFILE_TABLE_ERASE = f"""
{PROFILE_HISTORY} ANTI JOIN (FROM {_CURRENT_PROFILES} WHERE status = 'closed') USING (id)
"""
