-- Trials per trial month and outcome, with the share of the month.
with status as (
{qualify_trials}
),
per as (
    select cast(date_trunc('month', dt) as date) as month, coalesce(rejection_reason, 'good') as reason, count(*) as trials
    from status group by all
)
select month, reason, trials, trials / sum(trials) over (partition by month) as share
from per
