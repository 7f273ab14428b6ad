-- Per UTC month of run start: runs, failures, mean and max duration, runs over 300 seconds.
select cast(date_trunc('month', timezone('UTC', started_at)) as date) as month,
    count(*) as runs,
    count(*) filter (where not success) as failed,
    avg(elapsed_time) as avg_elapsed,
    max(elapsed_time) as max_elapsed,
    count(*) filter (where elapsed_time > 300) as over_limit
from build_runs
group by 1
