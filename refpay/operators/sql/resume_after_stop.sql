-- Keys of the four incremental tables after one uninterrupted first run.
with
{first_run_tables}
select 'referrers' as table_name, referrer_id as row_key from fr_referrers
union all select 'referrals', cast(id_tracking_order as varchar) from fr_referrals
union all select 'credits', referrer_id || '|' || cast(level as varchar) from fr_credits
union all select 'ledger', referrer_id from fr_ledger
