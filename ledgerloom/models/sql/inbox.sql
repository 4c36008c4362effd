-- The inbox's files judged, and the records of the sound ones as Bronze rows.
inbox_lines AS (
    SELECT file_name, record_id,
           regexp_full_match(text, '(("([^"]|"")*"([^,"][^,]*)?|[^,"][^,]*|),)*"([^"]|"")*') AS left_open,
           [if(starts_with(f, '"'), replace(regexp_replace(f, '^"((?:[^"]|"")*)"', '\1'), '""', '"'), f)
            FOR f IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"[^,]*|[^,]*),', 1)] AS fields
    FROM (SELECT file_name, record_id, record_text AS text FROM inbox_records WHERE trim(record_text, ' ') <> ''
          UNION ALL
          SELECT file_name, NULL, header_line FROM inbox_files)
),
judged_files AS (
    SELECT h.file_name, h.fields AS header,
           TRY_CAST(regexp_extract(h.file_name,
               '^(?:transactions|accounts)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$', 1) AS DATE) AS load_date,
           CASE WHEN h.file_name = 'transaction_codes.csv' THEN 'codes'
                WHEN load_date IS NOT NULL THEN split_part(h.file_name, '_', 1) END AS feed,
           EXISTS (FROM inbox_lines r
                   WHERE r.file_name = h.file_name AND (r.left_open OR len(r.fields) > len(h.fields))) AS malformed,
           list_has_any(h.fields, ['_source_file', '_ingested_at', '_run_id']) AS names_audit_column
    FROM inbox_lines h WHERE h.record_id IS NULL
),
sound_files AS (FROM judged_files WHERE feed IS NOT NULL AND NOT malformed AND NOT names_audit_column),
inbox_rows AS (
    SELECT f.feed, f.header, list_resize(r.fields, len(f.header), '') AS fields,
           row_number() OVER (PARTITION BY file_name ORDER BY r.record_id) AS _source_row_number,
           file_name AS _source_file, NULL::TIMESTAMPTZ AS _ingested_at, NULL::VARCHAR AS _run_id, f.load_date
    FROM sound_files f JOIN inbox_lines r USING (file_name) WHERE r.record_id IS NOT NULL
),
inbox_transactions AS (
    SELECT _source_row_number,
           fields[list_position(header, 'transaction_id')] AS transaction_id,
           fields[list_position(header, 'account_id')] AS account_id,
           fields[list_position(header, 'transaction_date')] AS transaction_date,
           fields[list_position(header, 'amount')] AS amount,
           fields[list_position(header, 'transaction_code')] AS transaction_code,
           fields[list_position(header, 'merchant_name')] AS merchant_name,
           fields[list_position(header, 'channel')] AS channel,
           _source_file, _ingested_at, _run_id, load_date
    FROM inbox_rows WHERE feed = 'transactions'
),
inbox_accounts AS (
    SELECT _source_row_number,
           fields[list_position(header, 'account_id')] AS account_id,
           fields[list_position(header, 'customer_name')] AS customer_name,
           fields[list_position(header, 'account_status')] AS account_status,
           fields[list_position(header, 'credit_limit')] AS credit_limit,
           fields[list_position(header, 'current_balance')] AS current_balance,
           fields[list_position(header, 'open_date')] AS open_date,
           fields[list_position(header, 'billing_cycle_start')] AS billing_cycle_start,
           fields[list_position(header, 'billing_cycle_end')] AS billing_cycle_end,
           _source_file, _ingested_at, _run_id, load_date
    FROM inbox_rows WHERE feed = 'accounts'
),
inbox_codes AS (
    SELECT _source_row_number,
           fields[list_position(header, 'transaction_code')] AS transaction_code,
           fields[list_position(header, 'description')] AS description,
           fields[list_position(header, 'debit_credit_indicator')] AS debit_credit_indicator,
           fields[list_position(header, 'transaction_type')] AS transaction_type,
           fields[list_position(header, 'affects_balance')] AS affects_balance,
           _source_file, _ingested_at, _run_id
    FROM inbox_rows WHERE feed = 'codes'
),
revised_codes AS (
    FROM inbox_codes
    UNION ALL BY NAME
    FROM bronze_transaction_codes WHERE NOT EXISTS (FROM sound_files WHERE feed = 'codes')
)
