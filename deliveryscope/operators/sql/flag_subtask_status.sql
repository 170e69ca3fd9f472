-- Each status spelling with its count and flags.
SELECT status, count(*) AS n,
       coalesce(lower(regexp_replace(status, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) IN ('done', 'closed', 'resolved', 'concluído', 'concluida', 'canceled', 'cancelled'), false) AS is_delivered,
       coalesce(status IN ('Done', 'Closed', 'Resolved', 'Concluído', 'Concluida', 'Canceled', 'Cancelled', 'Cancelado'), false) AS is_closed,
       coalesce(lower(status) = 'in progress', false) AS is_in_progress
FROM subtask_snapshot GROUP BY status
