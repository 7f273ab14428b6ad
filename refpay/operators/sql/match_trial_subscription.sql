-- Trials with the eligible subscription their buyer took that same UTC day.
with trials as (
{attribute_trials}
),
versions as (
{subscription_versions}
),
matches as (
    select t.id_tracking_order, v.*,
        count(*) over (partition by t.id_tracking_order) as n_matches,
        row_number() over (
            partition by t.id_tracking_order
            order by coalesce(v.cancel_date, timestamptz '9000-12-31 00:00:00+00') desc, v.created desc,
                     v.subscription_id_mm desc, v.sub_category desc nulls last, v.customer_id desc
        ) as rn
    from trials t
    join versions v on v.is_good_subscription and t.uq_email_created = v.uq_email_created
)
select id_tracking_order, subscription_id_mm, customer_id, created, cancel_date, product, sub_category, n_matches
from matches
where rn = 1
