-- The log of two daily runs and a third at an earlier time, which is refused.
with
{two_day_tables},
added as (
    select row_load_date_time as run_ts, 'referrers' as t from referrers union all
    select row_load_date_time, 'referrals' from referrals union all
    select row_load_date_time, 'credits' from credits union all
    select row_load_date_time, 'ledger' from ledger
)
select run_ts, 'success' as status, count(*) filter (where t = 'referrers') as referrers_added,
    count(*) filter (where t = 'referrals') as referrals_added, count(*) filter (where t = 'credits') as credits_added,
    count(*) filter (where t = 'ledger') as ledger_added
from added group by run_ts
union all
select timestamptz '2025-01-01 04:00:00+00', 'failed', 0, 0, 0, 0
