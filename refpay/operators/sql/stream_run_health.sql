-- Node counts per build run with at least one node.
select run_id,
    count(*) filter (where status in ('success', 'pass')) as num_success,
    count(*) filter (where status = 'warn') as num_warn,
    count(*) filter (where status in ('error', 'fail')) as num_error,
    count(*) filter (where status = 'skipped') as num_skip,
    count(*) as num_total
from run_nodes
group by run_id
