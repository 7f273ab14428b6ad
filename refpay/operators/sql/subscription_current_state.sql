-- Latest captured version of each subscription and its effective end.
with ranked as (
    select *, row_number() over (
        partition by id
        order by _synced_at desc, (cancel_at is not null) desc, cancel_at desc nulls last, canceled_at desc nulls last,
                 customer_id desc, created desc, status desc
    ) as rn
    from subscription_history
),
versions as (
    select id, count(*) as n_versions
    from (select distinct * from subscription_history)
    group by id
)
select r.id, r.customer_id, r.created,
    coalesce(r.cancel_at, r.canceled_at) as end_date,
    r.status,
    coalesce(r.cancel_at, r.canceled_at) is null or coalesce(r.cancel_at, r.canceled_at) > timestamptz '2025-07-01 00:00:00+00' as is_open,
    v.n_versions
from ranked r join versions v on r.id = v.id
where r.rn = 1
