-- Days from trial to first qualifying payment for good referrals, per trial month.
with status as (
{qualify_trials}
),
good as (
    select cast(date_trunc('month', dt) as date) as month,
        cast(cast(timezone('UTC', first_paid) as date) - cast(dt as date) as bigint) as days
    from status
    where is_good_referral = 1 and first_paid is not null
)
select month, count(*) as referrals, avg(days) as avg_days, min(days) as min_days,
    cast(quantile_disc(days, 0.5) as bigint) as median_days, max(days) as max_days
from good
group by month
