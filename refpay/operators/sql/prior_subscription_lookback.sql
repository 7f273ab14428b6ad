-- Trials whose buyer had a subscription running within six months before the trial.
with trials as (
{attribute_trials}
),
versions as (
{subscription_versions}
)
select distinct t.id_tracking_order
from trials t
join versions v
  on t.email = v.email
 and cast(t.dt as date) > cast(timezone('UTC', v.created) as date)
 and (v.cancel_date is null or cast(timezone('UTC', v.cancel_date) as date) > cast(cast(t.dt as date) - interval 6 month as date))
