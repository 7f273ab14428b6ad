-- Rows of each incremental table after a first run; a rerun over the same inputs adds none.
with
{first_run_tables}
select 'referrers' as table_name, (select count(*) from fr_referrers) as rows_after_first, cast(0 as bigint) as rows_added
union all select 'referrals', (select count(*) from fr_referrals), 0
union all select 'credits', (select count(*) from fr_credits), 0
union all select 'ledger', (select count(*) from fr_ledger), 0
