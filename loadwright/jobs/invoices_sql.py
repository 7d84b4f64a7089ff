"""DuckDB queries for the expected results of the ``invoices`` jobs."""

_PARSED_LINES = r"""(
    SELECT *,
           try_cast(regexp_extract(qty, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER) AS quantity,
           try_cast(regexp_extract(net_amt, '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE) AS net_amount,
           try_strptime(regexp_extract(issued, '^ *(\d\d/\d\d/\d{4}) *$', 1), '%d/%m/%Y')::DATE AS issued_on
    FROM src_invoices
)"""

INVALID_VALUES = f"""
    SELECT line_seq, column_name, declared_type, raw_value
    FROM (
        SELECT line_seq, unnest(['qty', 'net_amt', 'issued']) AS column_name,
               unnest(['INTEGER', 'NUMERIC', 'DATE']) AS declared_type, unnest([qty, net_amt, issued]) AS raw_value,
               unnest([quantity IS NULL, net_amount IS NULL, issued_on IS NULL]) AS unread
        FROM {_PARSED_LINES}
    )
    WHERE unread AND trim(raw_value, ' ') != ''
"""

TYPED_LINES = f"""
    SELECT line_seq, invoice_no, quantity, net_amount, issued_on
    FROM {_PARSED_LINES} c ANTI JOIN ({INVALID_VALUES}) f USING (line_seq)
"""

LINES_AFTER_CSV = """
    SELECT line_seq, nullif(invoice_no, '') AS invoice_no, nullif(net_amt, '') AS net_text,
           nullif(branch_cd, '') AS branch_code, nullif(remark, '') AS description
    FROM src_invoices
"""
