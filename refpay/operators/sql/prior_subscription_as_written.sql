-- Trials rejected by the production recency rule.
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
 and cast(t.dt as date) > cast(coalesce(cast(timezone('UTC', v.cancel_date) as date), date '9000-12-31') - interval 6 month as date)
