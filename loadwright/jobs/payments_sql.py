"""DuckDB queries for the expected results of the ``payments`` jobs.

DuckDB uses the first occurrence of a duplicate JSON key and accepts trailing commas and NaN, so these
queries are only valid for input that contains none of these.
"""

NOTICES = r"""(
    SELECT doc_seq, if(json_valid(body) AND regexp_matches(body, '^\s*\{'), body, NULL)::JSON AS doc
    FROM src_payments
)"""


def member(path: str, *json_types: str) -> str:
    """Build SQL that extracts ``path`` from ``doc`` as a string, or null if its DuckDB type isn't in ``json_types``."""
    return f"if(json_type(doc, '$.{path}') IN {list(json_types)}, doc ->> '$.{path}', NULL)"


TYPED_NOTICES = rf"""
    SELECT doc_seq, doc IS NOT NULL AS readable, {member("ref", "VARCHAR")} AS payment_ref,
           try_cast({member("account", "BIGINT", "UBIGINT")} AS BIGINT) AS account_id,
           {member("amount", "BIGINT", "UBIGINT", "DOUBLE")}::DOUBLE AS amount,
           {member("urgent", "BOOLEAN")}::BOOLEAN AS urgent,
           {member("payer.name", "VARCHAR")} AS payer_name, {member("payer.zone", "VARCHAR")} AS payer_zone,
           json_array_length({member("invoices", "ARRAY")})::INTEGER AS invoice_count,
           trim(regexp_replace({member("note", "VARCHAR")}, '[ \t-\r]+', ' ', 'g'), ' ') AS note
    FROM {NOTICES}
"""

NOTICE_LAYOUT = f"""
    WITH members AS (
        SELECT m.key AS member_name,
               CASE WHEN m.type LIKE '%BIGINT' AND try_cast(m.value::VARCHAR AS BIGINT) IS NOT NULL THEN 'bigint'
                    WHEN m.type IN ('UBIGINT', 'DOUBLE') THEN 'double'
                    WHEN m.type IN ('BOOLEAN', 'ARRAY') THEN lower(m.type)
                    WHEN m.type = 'OBJECT' THEN 'struct'
                    WHEN m.type = 'VARCHAR' THEN 'string' END AS kind
        FROM {NOTICES} n, json_each(n.doc) m
    )
    SELECT member_name,
           CASE WHEN min(kind) = max(kind) THEN min(kind)
                WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double' ELSE 'string' END AS inferred_type,
           count(*) AS doc_count, count(*) - count(kind) AS null_count
    FROM members GROUP BY member_name
"""
