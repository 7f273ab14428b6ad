-- A full refresh after a first run: refused for the ledger only, and no table changes size.
with
{first_run_tables},
counts as (
    select 'trials' as table_name, (select count(*) from fr_trials) as n
    union all select 'trial_status', (select count(*) from fr_status)
    union all select 'referrers', (select count(*) from fr_referrers)
    union all select 'referrals', (select count(*) from fr_referrals)
    union all select 'credits', (select count(*) from fr_credits)
    union all select 'ledger', (select count(*) from fr_ledger)
)
select table_name, table_name = 'ledger' as refused, n as rows_before, n as rows_after from counts
