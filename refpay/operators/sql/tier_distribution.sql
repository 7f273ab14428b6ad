-- Referrers per highest credit tier reached after a first run (0: positive total below the first tier).
with totals as (
{first_run_rewards}
),
levels as (
    select t.referrer_id, coalesce(max(c.level), 0) as level, coalesce(sum(c.credits), 0) as credits
    from totals t left join credit_tiers c on t.points >= c.points
    where t.points > 0
    group by t.referrer_id
),
all_levels as (select unnest(range(0, (select count(*) from credit_tiers) + 1)) as level)
select cast(a.level as bigint) as level,
    cast(count(l.referrer_id) as bigint) as referrers,
    cast(coalesce(sum(l.credits), 0) as bigint) as credits_paid
from all_levels a left join levels l on a.level = l.level
group by a.level
