-- One summary per build run: node counts by class, elapsed time, billed GB, error and warning lists.
with per_run as (
    select run_id,
        count(*) filter (where status in ('success', 'pass')) as num_success,
        count(*) filter (where status = 'warn') as num_warn,
        count(*) filter (where status in ('error', 'fail')) as num_error,
        count(*) filter (where status = 'skipped') as num_skip,
        count(*) as num_total,
        coalesce(sum(bytes_billed), 0) as bytes,
        coalesce(string_agg(node_name || ' - ' || coalesce(message, '') || chr(10), '' order by position) filter (where status in ('error', 'fail')), '') as errors,
        coalesce(string_agg(node_name || ' - ' || coalesce(message, '') || chr(10), '' order by position) filter (where status = 'warn'), '') as warnings
    from run_nodes
    group by run_id
)
select r.run_id,
    cast(case when coalesce(p.num_success, 0) = coalesce(p.num_total, 0) then 1 else 0 end as bigint) as is_success,
    coalesce(p.num_success, 0) as num_success,
    coalesce(p.num_warn, 0) as num_warn,
    coalesce(p.num_error, 0) as num_error,
    coalesce(p.num_skip, 0) as num_skip,
    coalesce(p.num_total, 0) as num_total,
    r.elapsed_time,
    floor((coalesce(p.bytes, 0) + 50000000) / 100000000) / 10.0 as gb_processed,
    coalesce(p.errors, '') as errors,
    coalesce(p.warnings, '') as warnings
from build_runs r left join per_run p on r.run_id = p.run_id
