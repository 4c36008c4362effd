WITH {{landed}}
SELECT l._source_file, l._source_row_number, l.account_id, l.file_date,
       w._source_file AS winning_file, w._source_row_number AS winning_row_number,
       concat_ws(',',
           if(l.customer_name IS DISTINCT FROM w.customer_name, 'customer_name', NULL),
           if(l.account_status IS DISTINCT FROM w.account_status, 'account_status', NULL),
           if(l.credit_limit IS DISTINCT FROM w.credit_limit, 'credit_limit', NULL),
           if(l.current_balance IS DISTINCT FROM w.current_balance, 'current_balance', NULL),
           if(l.open_date IS DISTINCT FROM w.open_date, 'open_date', NULL),
           if(l.billing_cycle_start IS DISTINCT FROM w.billing_cycle_start, 'billing_cycle_start', NULL),
           if(l.billing_cycle_end IS DISTINCT FROM w.billing_cycle_end, 'billing_cycle_end', NULL)) AS changed_fields
FROM ranked_accounts l
JOIN ranked_accounts w ON w.account_id IS NOT DISTINCT FROM l.account_id
                      AND w.file_date IS NOT DISTINCT FROM l.file_date
WHERE l.place > 1 AND w.place = 1
