"""DuckDB reference queries that define the expected results of the ``accounts`` jobs.

Surrogate key generation depends on the target, so account_sk is null here for new accounts.
"""

from loadwright.jobs.ledger_sql import (
    ACCOUNT_COLUMNS,
    ACCOUNT_HAS_VALUE,
    LATEST_POSTINGS,
)

_IS_LATEST = "extract_seq = max(extract_seq) OVER (PARTITION BY acct_id)"

AFTER_UPSERTING_CHANGES = f"""
    WITH changes AS (
        SELECT {ACCOUNT_COLUMNS} FROM src_accounts WHERE {ACCOUNT_HAS_VALUE} QUALIFY acct_id IS NULL OR {_IS_LATEST}
    )
    SELECT * FROM dw_accounts ANTI JOIN changes USING (account_id)
    UNION ALL BY NAME
    SELECT c.*, a.account_sk, a.steward_note FROM changes c LEFT JOIN dw_accounts a USING (account_id)
"""

PREVIEWED_ACTIONS = f"""
    WITH compared AS (
        SELECT extract_seq, acct_id, {ACCOUNT_HAS_VALUE} AS has_value, {_IS_LATEST} AS is_last, account_sk,
               concat_ws(',',
                   if(branch_cd IS DISTINCT FROM branch_code, 'branch_code', NULL),
                   if(credit_lim IS DISTINCT FROM credit_limit, 'credit_limit', NULL),
                   if(holder_nm IS DISTINCT FROM holder_name, 'holder_name', NULL),
                   if(parent_acct_id IS DISTINCT FROM parent_account_id, 'parent_account_id', NULL),
                   if(segment_cd IS DISTINCT FROM segment_code, 'segment_code', NULL)) AS changed
        FROM src_accounts LEFT JOIN dw_accounts ON account_id = acct_id
    )
    SELECT extract_seq, acct_id AS account_id,
           CASE WHEN NOT has_value THEN 'skip' WHEN acct_id IS NULL THEN 'insert'
                WHEN NOT is_last THEN 'superseded' WHEN account_sk IS NULL THEN 'insert'
                WHEN changed = '' THEN 'unchanged' ELSE 'update' END AS action,
           if(action = 'update', changed, NULL) AS changed_columns
    FROM compared
"""

AFTER_APPENDING_NEW = f"""
    SELECT * FROM dw_accounts
    UNION ALL BY NAME
    SELECT {ACCOUNT_COLUMNS} FROM src_accounts
    WHERE acct_id IS NOT NULL AND acct_id NOT IN (SELECT account_id FROM dw_accounts) QUALIFY {_IS_LATEST}
"""

FACTS_WITH_ACCOUNTS = f"""
    SELECT txn_id, book_dt, amt, account_sk, acct_id AS account_id,
           if(acct_id IS NOT NULL AND account_sk IS NULL, 'UNKNOWN', a.segment_code) AS segment_code
    FROM {LATEST_POSTINGS} p LEFT JOIN dw_accounts a ON a.account_id = p.acct_id
"""

VALIDITY_PERIODS = """
    WITH states AS (
        SELECT *, struct_pack(segment_cd, branch_cd, credit_lim) AS state FROM src_accounts
        WHERE acct_id IS NOT NULL AND changed_ts IS NOT NULL
        QUALIFY extract_seq = max(extract_seq) OVER (PARTITION BY acct_id, changed_ts)
    ),
    openers AS (
        SELECT * FROM states
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY acct_id ORDER BY changed_ts)
    )
    SELECT acct_id AS account_id, changed_ts AS valid_from,
           lead(changed_ts) OVER (PARTITION BY acct_id ORDER BY changed_ts) AS valid_to,
           valid_to IS NULL AS is_current,
           segment_cd AS segment_code, branch_cd AS branch_code, credit_lim AS credit_limit
    FROM openers
"""

FLAT_HIERARCHY = """
    WITH RECURSIVE below AS (
        SELECT account_id, account_id AS top, 0 AS steps, parent_account_id IS NULL AS rooted
        FROM dw_accounts
        WHERE parent_account_id IS NULL OR parent_account_id NOT IN (SELECT account_id FROM dw_accounts)
        UNION ALL
        SELECT a.account_id, top, steps + 1, rooted
        FROM dw_accounts a JOIN below ON a.parent_account_id = below.account_id
    )
    SELECT account_id, if(rooted, top, NULL) AS root_account_id, if(rooted, steps, NULL) AS depth,
           CASE WHEN rooted THEN 'rooted' WHEN NOT rooted THEN 'orphaned' ELSE 'cyclic' END AS outcome
    FROM dw_accounts LEFT JOIN below USING (account_id)
"""
