-- Per node name: runs, failures, warnings, skips, other statuses, failure rate, last failed run.
select node_name,
    count(*) as runs,
    count(*) filter (where status in ('error', 'fail')) as failures,
    count(*) filter (where status = 'warn') as warnings,
    count(*) filter (where status = 'skipped') as skips,
    count(*) filter (where status not in ('error', 'fail', 'warn', 'skipped')) as other,
    count(*) filter (where status in ('error', 'fail')) / count(*) as failure_rate,
    max(run_id) filter (where status in ('error', 'fail')) as last_failed_run
from run_nodes
group by node_name
