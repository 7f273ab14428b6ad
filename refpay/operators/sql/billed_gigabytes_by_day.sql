-- Per UTC day of run start: runs, billed bytes and gigabytes, failed runs.
with bytes as (select run_id, sum(bytes_billed) as b from run_nodes group by run_id),
per_day as (
    select cast(timezone('UTC', r.started_at) as date) as day, count(*) as runs,
        cast(coalesce(sum(b.b), 0) as bigint) as bytes,
        count(*) filter (where not r.success) as failed_runs
    from build_runs r left join bytes b on r.run_id = b.run_id
    group by 1
)
select day, runs, bytes, floor((bytes + 50000000) / 100000000) / 10.0 as gb, failed_runs from per_day
