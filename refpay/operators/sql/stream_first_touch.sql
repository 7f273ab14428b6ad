-- Final state of streaming first-touch attribution: the batch trials, keyed by email.
with trials as (
{attribute_trials}
)
select email, id_tracking_order, dt, referrer_id, subscription_id from trials
