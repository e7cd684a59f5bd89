"""What the loading queries return, stated as plain DuckDB SQL. The tests compare the two."""

from bookgauge.schema import MONEY_TYPE, RATE_TYPE, SOURCE_COLUMNS

_CSV_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",\r\n]*)'
_NUMBER_PATTERNS = {
    "int": r"-?[0-9]+",
    "bigint": r"-?[0-9]+",
    MONEY_TYPE: r"-?[0-9]+(\.[0-9]{1,2}0*)?",
    RATE_TYPE: r"-?[0-9]+(\.[0-9]{1,6}0*)?",
}
_RAW_COLUMNS_SQL = ", ".join(
    f"cells[list_position(header, '{c.header}')] AS {c.name}" for c in SOURCE_COLUMNS
)
_INVALID_NUMBER_CONDITION = " OR ".join(
    f"({c.name} IS NOT NULL AND (NOT regexp_full_match({c.name}, '{_NUMBER_PATTERNS[c.sql_type]}')"
    f" OR try_cast({c.name} AS {c.sql_type}) IS NULL))"
    for c in SOURCE_COLUMNS
    if c.sql_type in _NUMBER_PATTERNS
)
_TYPED_COLUMNS_SQL = ", ".join(
    f"try_cast({c.name} AS {c.sql_type}) AS {c.name}" for c in SOURCE_COLUMNS
)

# Defines `judged`, every record with its outcome, and `loaded`, the typed rows.
PARSED_RECORDS_CTE = f"""
    split AS (
        SELECT *, list_transform(
            regexp_extract_all(csv_text || ',', '({_CSV_FIELD_PATTERN}),', 1),
            lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
        ) AS cells
        FROM csv_records
    ), headers AS (
        SELECT file_name, min(record_id) AS header_id, arg_min(cells, record_id) AS header
        FROM split GROUP BY file_name
    ), named AS (
        SELECT file_name, record_id = header_id AS is_header, {_RAW_COLUMNS_SQL},
               regexp_full_match(csv_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') AND len(cells) = len(header)
                   AS is_whole
        FROM split JOIN headers USING (file_name)
    ), judged AS (
        SELECT file_name, {_TYPED_COLUMNS_SQL},
               CASE WHEN is_header THEN NULL WHEN NOT is_whole THEN 'malformed'
                    WHEN {_INVALID_NUMBER_CONDITION} THEN 'bad_number' ELSE 'loaded' END AS outcome
        FROM named
    ), loaded AS (
        SELECT * EXCLUDE (outcome) FROM judged WHERE outcome = 'loaded'
    )"""

RAW_CSV_INGEST = f"""
    WITH {PARSED_RECORDS_CTE}
    SELECT file_name, count(outcome) AS records,
           count(*) FILTER (outcome = 'loaded') AS loaded,
           count(*) FILTER (outcome = 'malformed') AS malformed,
           count(*) FILTER (outcome = 'bad_number') AS bad_number,
           sum(balance) FILTER (outcome = 'loaded') AS total_balance
    FROM judged GROUP BY file_name"""

TABLE_SCAN = "SELECT * FROM account_extract"

MATERIALIZE_TABLE = """
    SELECT customer_id, account_id, loan_amount, loan_purpose, loan_term, interest_rate, loan_status
    FROM account_extract"""

MATERIALIZE_VIEW = MATERIALIZE_TABLE
