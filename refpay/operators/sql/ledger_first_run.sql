-- The ledger after a first daily run at 2025-01-01 05:00:00.
with totals as (
{first_run_rewards}
),
status as (
{qualify_trials}
),
referrers as (select distinct referrer_id from status where referrer_id is not null),
credit_totals as (
    select t.referrer_id, cast(sum(c.credits) as bigint) as credits
    from totals t join credit_tiers c on t.points >= c.points
    group by t.referrer_id
)
select md5(r.referrer_id || '-' || '2025-01-01 05:00:00.000000') as pk,
    r.referrer_id,
    c.credits as credits_agg_new, cast(0 as bigint) as credits_agg_old, c.credits as credits,
    t.points as points_agg_new, cast(0 as bigint) as points_agg_old, t.points as points,
    timestamptz '2025-01-01 05:00:00+00' as row_load_date_time
from referrers r
left join credit_totals c on r.referrer_id = c.referrer_id
left join totals t on r.referrer_id = t.referrer_id
where c.credits > 0 or t.points > 0
