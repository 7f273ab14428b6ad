-- Per run of two consecutive daily runs: affiliates with a ledger row and summed deltas.
with
{two_day_tables}
select row_load_date_time, count(distinct referrer_id) as affiliates,
    cast(coalesce(sum(credits), 0) as bigint) as credits, cast(coalesce(sum(points), 0) as bigint) as points
from ledger
group by row_load_date_time
