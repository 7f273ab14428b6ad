-- Top 20 affiliates by points after a first run, boundary ties kept.
with totals as (
{first_run_rewards}
),
status as (
{qualify_trials}
),
ranked as (
    select t.*, (select count(*) from totals t2 where t2.points > t.points) + 1 as rank from totals t
),
tops as (
    select t.referrer_id, max(c.level) as top_level from totals t join credit_tiers c on t.points >= c.points group by t.referrer_id
),
tried as (select referrer_id, count(*) as trials from status group by referrer_id)
select cast(r.rank as bigint) as rank, r.referrer_id, r.points, r.n_referrals as good,
    coalesce(tr.trials, 0) as trials, tp.top_level
from ranked r left join tops tp on r.referrer_id = tp.referrer_id left join tried tr on r.referrer_id = tr.referrer_id
where r.rank <= 20
