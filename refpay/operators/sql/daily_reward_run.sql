-- Payouts pending after a first daily run: per affiliate with a ledger row.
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
),
ledger as (
    select r.referrer_id, c.credits as credits_agg_new, t.points as points_agg_new
    from referrers r
    left join credit_totals c on r.referrer_id = c.referrer_id
    left join totals t on r.referrer_id = t.referrer_id
    where c.credits > 0 or t.points > 0
)
select referrer_id as affiliate_code,
    cast(coalesce(100 * credits_agg_new, 0) as bigint) as credits,
    cast(coalesce(points_agg_new, 0) as bigint) as points,
    points_agg_new as cumulative_points
from ledger
