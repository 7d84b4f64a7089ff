"""DuckDB reference queries that define the expected output of the ``specs`` jobs.

DuckDB normalizes JSON numbers and accepts trailing commas, so these queries are valid only for specs
with canonically formatted numbers and no trailing commas.
"""

from loadwright.jobs.topic_sql import JOB_RECORDS, SPEC_DOCUMENT

_RECORD_KEY = "partition_no, msg_offset"
_STEP_KEY = f"{_RECORD_KEY}, step"
_DECLARED_TYPES = "('TEXT', 'INTEGER', 'NUMERIC', 'DATE')"

SPEC_TABLES = rf"""
    jobs AS MATERIALIZED (SELECT *, {SPEC_DOCUMENT} AS doc FROM ({JOB_RECORDS})),
    members AS MATERIALIZED (
        SELECT {_RECORD_KEY}, m.key AS name, arg_max_null(m.value, m.id) AS content, content ->> '$' AS text,
               try_cast(regexp_extract(name, '^(0|[1-9][0-9]*)-', 1) AS INTEGER) AS step,
               regexp_replace(name, '^[0-9]+-', '') AS rest
        FROM jobs, json_each(doc) m GROUP BY {_RECORD_KEY}, m.key HAVING text IS NOT NULL
    ),
    named_steps AS (
        SELECT {_STEP_KEY},
               max(text) FILTER (rest = 'source') AS source_profile,
               max(text) FILTER (rest = 'target') AS target_profile,
               max(text) FILTER (rest = 'query') AS source_sql,
               max(text) FILTER (rest = 'target-table') AS target_table
        FROM members WHERE step IS NOT NULL GROUP BY {_STEP_KEY}
    ),
    steps AS MATERIALIZED (
        SELECT * FROM named_steps
        WHERE lower(source_profile) NOT IN ('', 'null') AND lower(target_profile) NOT IN ('', 'null')
        QUALIFY step + 1 = row_number() OVER (PARTITION BY {_RECORD_KEY} ORDER BY step)
    ),
    step_members AS (SELECT * FROM members SEMI JOIN steps USING ({_STEP_KEY})),
    headers AS (
        SELECT {_RECORD_KEY}, doc IS NOT NULL AS readable, if(p.text = '', '1', p.text) AS process_id,
               n.text AS job_name, if(readable, coalesce(active, 0), NULL)::INTEGER AS step_count
        FROM jobs
        LEFT JOIN (FROM members WHERE name = 'process_id') p USING ({_RECORD_KEY})
        LEFT JOIN (FROM members WHERE name = '0-id') n USING ({_RECORD_KEY})
        LEFT JOIN (SELECT {_RECORD_KEY}, count(*) AS active FROM steps GROUP BY ALL) USING ({_RECORD_KEY})
    ),
    fields AS (
        SELECT {_STEP_KEY}, rest[7:] AS field_name, f IS NOT NULL AS well_formed, f ->> 'id' AS source_expr,
               f ->> 'targetField' AS target_field, f ->> 'type' AS declared_type,
               (f ->> 'autoIncr')::BOOLEAN AS auto_incr, (f ->> 'isPk')::BOOLEAN AS is_pk
        FROM (
            SELECT *, if(json_type(content, ['id', 'targetField', 'type', 'autoIncr', 'isPk'])
                         = ['VARCHAR', 'VARCHAR', 'VARCHAR', 'BOOLEAN', 'BOOLEAN'], content, NULL) AS f
            FROM step_members WHERE starts_with(rest, 'field-')
        )
    ),
    parameters AS (
        SELECT {_STEP_KEY}, rest[11:] AS parameter_name, text AS parameter_value
        FROM step_members WHERE starts_with(rest, 'parameter-')
    ),
    statements AS (
        SELECT {_STEP_KEY}, split_part(rest, '-', 1) AS phase, try_cast(split_part(rest, '-', 3) AS INTEGER) AS seq,
               text AS statement_sql, name
        FROM step_members WHERE regexp_full_match(rest, '(pre|post)-query-(0|[1-9][0-9]*)') AND text != ''
        QUALIFY seq + 1 = row_number() OVER (PARTITION BY {_STEP_KEY}, phase ORDER BY seq)
    ),
    routed AS (
        SELECT steps.*, database_name,
               CASE WHEN driver_class LIKE '%mysql%' THEN 'mysql' WHEN driver_class LIKE '%postgre%' THEN 'postgre'
                    WHEN driver_class LIKE '%oracle%' THEN 'oracle' WHEN driver_class LIKE '%' THEN 'other'
               END AS family
        FROM steps LEFT JOIN connection_profiles ON profile_name = target_profile
    ),
    conditions AS (
        SELECT {_STEP_KEY}, field_name, target_field, declared_type, trim(given, ' ') AS trimmed,
               if(declared_type = 'TEXT', given, NULL) AS text_value,
               try_cast(if(declared_type = 'INTEGER' AND trimmed ~ '[+-]?\d+', trimmed, NULL) AS BIGINT)
                   AS integer_value,
               try_cast(if(declared_type = 'NUMERIC' AND trimmed ~ '[+-]?\d+(\.\d+)?', trimmed, NULL) AS DOUBLE)
                   AS numeric_value,
               try_cast(substr(trimmed, instr(layout, 'YYYY'), 4) || '-' || substr(trimmed, instr(layout, 'MM'), 2)
                        || '-' || substr(trimmed, instr(layout, 'DD'), 2) AS DATE) AS guess,
               if(declared_type = 'DATE' AND trimmed = layout.regexp_replace('YYYY', strftime(guess, '%Y'))
                      .regexp_replace('MM', strftime(guess, '%m')).regexp_replace('DD', strftime(guess, '%d')),
                  guess, NULL) AS date_value
        FROM fields
        JOIN (SELECT {_STEP_KEY}, parameter_name AS target_field, parameter_value AS given FROM parameters)
            USING ({_STEP_KEY}, target_field)
        LEFT JOIN (SELECT {_STEP_KEY}, parameter_value AS layout FROM parameters WHERE parameter_name = 'format')
            USING ({_STEP_KEY})
        SEMI JOIN (FROM routed WHERE family = 'postgre') USING ({_STEP_KEY})
        WHERE is_pk
    ),
    judged_conditions AS (
        SELECT {_STEP_KEY}, field_name, target_field, declared_type,
               text_value IS NOT NULL OR coalesce(integer_value, numeric_value) IS NOT NULL
                   OR date_value IS NOT NULL AS usable,
               text_value, integer_value, numeric_value, date_value
        FROM conditions
    ),
    reads AS (
        SELECT DISTINCT {_STEP_KEY}, lower(found) AS source_table, lower(target_table) AS target_table
        FROM steps, unnest(regexp_extract_all(source_sql, '(?i)\b(?:from|join)[ \t-\r]+([\w.]+)', 1)) AS t (found)
        WHERE steps.target_table != ''
    )
"""

HEADERS = f"WITH {SPEC_TABLES} SELECT * FROM headers"
STEPS = f"WITH {SPEC_TABLES} SELECT * FROM steps"
FIELDS = f"WITH {SPEC_TABLES} SELECT * FROM fields"
PARAMETERS = f"WITH {SPEC_TABLES} SELECT * FROM parameters"
DELETE_CONDITIONS = f"WITH {SPEC_TABLES} SELECT * FROM judged_conditions"

STATEMENTS = f"""
    WITH {SPEC_TABLES}
    SELECT * EXCLUDE (name),
           (row_number() OVER (PARTITION BY {_RECORD_KEY} ORDER BY step, phase DESC, seq))::INTEGER AS run_order
    FROM statements
"""

VALIDATION_ERRORS = f"""
    WITH {SPEC_TABLES}
    SELECT {_RECORD_KEY}, NULL::INTEGER AS step, 'unreadable' AS fault FROM headers WHERE NOT readable
    UNION SELECT {_RECORD_KEY}, NULL, 'no_process_id' FROM headers WHERE readable AND process_id IS NULL
    UNION SELECT {_RECORD_KEY}, NULL, 'no_job_name' FROM headers WHERE step_count > 0 AND job_name IS NULL
    UNION SELECT {_STEP_KEY}, 'unknown_profile' FROM routed
        WHERE family IS NULL
           OR source_profile NOT IN (SELECT profile_name FROM connection_profiles WHERE driver_class IS NOT NULL)
    UNION SELECT {_STEP_KEY}, 'no_query' FROM steps WHERE coalesce(source_sql, '') = ''
    UNION SELECT {_STEP_KEY}, 'no_target_table' FROM steps WHERE coalesce(target_table, '') = ''
    UNION SELECT {_STEP_KEY}, 'no_database' FROM routed WHERE family = 'mysql' AND database_name IS NULL
    UNION SELECT {_STEP_KEY}, 'bad_field' FROM fields WHERE NOT well_formed
    UNION SELECT {_STEP_KEY}, 'unknown_type' FROM fields WHERE declared_type NOT IN {_DECLARED_TYPES}
    UNION SELECT {_STEP_KEY}, 'no_columns' FROM fields GROUP BY {_STEP_KEY}
        HAVING bool_and(auto_incr) AND bool_or(lower(source_expr) != lower(target_field))
    UNION SELECT {_STEP_KEY}, 'no_delete_condition' FROM routed ANTI JOIN conditions USING ({_STEP_KEY})
        WHERE family = 'postgre'
    UNION SELECT {_STEP_KEY}, 'bad_parameter' FROM judged_conditions WHERE declared_type IN {_DECLARED_TYPES} AND NOT usable
"""

OUTPUT_COLUMNS = f"""
    WITH {SPEC_TABLES},
    spark_types (declared_type, spark_type) AS (
        VALUES ('TEXT', 'string'), ('INTEGER', 'int'), ('NUMERIC', 'double'), ('DATE', 'date')
    )
    SELECT {_STEP_KEY}, coalesce(bool_or(lower(source_expr) != lower(target_field)), false) AS projects,
           if(projects, coalesce(string_agg(source_expr || ' AS ' || target_field, ', ' ORDER BY field_name)
                                 FILTER (NOT auto_incr), ''), NULL) AS select_list,
           if(bool_or(NOT auto_incr AND spark_type IS NULL), NULL,
              coalesce(string_agg(target_field || ' ' || spark_type, ', ' ORDER BY field_name)
                       FILTER (NOT auto_incr), '')) AS declared_schema,
           coalesce(string_agg(target_field, ', ' ORDER BY field_name) FILTER (is_pk), '') AS key_columns
    FROM steps LEFT JOIN fields USING ({_STEP_KEY}) LEFT JOIN spark_types USING (declared_type)
    GROUP BY {_STEP_KEY}
"""

ROUTING = f"""
    WITH {SPEC_TABLES}
    SELECT {_STEP_KEY}, target_profile, family,
           CASE WHEN family = 'postgre' THEN 'replace' WHEN family IS NOT NULL THEN 'append' END AS write_mode,
           CASE WHEN family IS NULL OR target_table = '' THEN NULL
                WHEN family = 'mysql' THEN database_name || '.' || target_table ELSE target_table END AS full_table
    FROM routed
"""

UNREACHABLE_MEMBERS = f"""
    WITH {SPEC_TABLES}
    SELECT {_RECORD_KEY}, name AS member_name, 'inactive_step' AS reason
    FROM members ANTI JOIN steps USING ({_STEP_KEY}) WHERE regexp_matches(name, '^[0-9]+-')
    UNION ALL
    SELECT {_RECORD_KEY}, name, 'inactive_statement'
    FROM step_members ANTI JOIN statements USING ({_RECORD_KEY}, name)
    WHERE regexp_full_match(rest, '(pre|post)-query-[0-9]+') AND text != ''
"""

LINEAGE = f"""
    WITH {SPEC_TABLES}
    SELECT source_table, target_table, count(*) AS step_count, count(DISTINCT msg_key) AS job_count,
           max(msg_ts) AS last_seen
    FROM reads JOIN jobs USING ({_RECORD_KEY}) GROUP BY source_table, target_table
"""

DOWNSTREAM_TABLES = f"""
    WITH RECURSIVE {SPEC_TABLES},
    links AS MATERIALIZED (SELECT DISTINCT source_table, target_table FROM reads),
    chains (upstream_table, downstream_table, links_used) AS (
        SELECT *, 1 FROM links
        UNION
        SELECT upstream_table, target_table, links_used + 1 FROM chains JOIN links ON source_table = downstream_table
        WHERE links_used < (SELECT count(DISTINCT target_table) FROM links)
    )
    SELECT upstream_table, downstream_table, min(links_used) AS hops FROM chains GROUP BY ALL
"""
