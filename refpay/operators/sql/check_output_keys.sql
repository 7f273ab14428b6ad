-- Unique and not-NULL checks of the keyed outputs of a first daily run.
with
{first_run_tables},
keys as (
    select 'trial_status' as table_name, 'id_tracking_order' as key_column, cast(id_tracking_order as varchar) as k from fr_status
    union all select 'referrals', 'id_tracking_order', cast(id_tracking_order as varchar) from fr_referrals
    union all select 'credits', 'pk', pk from fr_credits
    union all select 'referrers', 'referrer_id', referrer_id from fr_referrers
),
per_key as (select table_name, key_column, k, count(*) as n from keys group by all),
stats as (
    select table_name, key_column,
        cast(count(*) filter (where k is not null and n > 1) as bigint) as uniq,
        cast(coalesce(sum(n) filter (where k is null), 0) as bigint) as nulls
    from per_key group by all
)
select table_name, key_column, 'unique' as "check", uniq as violations, uniq = 0 as passed from stats
union all
select table_name, key_column, 'not_null', nulls, nulls = 0 from stats
