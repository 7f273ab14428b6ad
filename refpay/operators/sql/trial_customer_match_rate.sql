-- Per trial month: trials whose email belongs to a billing customer.
with trials as (
{attribute_trials}
),
known as (
    select distinct lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) as email
    from billing_customer where email is not null
)
select cast(date_trunc('month', t.dt) as date) as month,
    count(*) as trials,
    count(*) filter (where k.email is not null) as matched,
    count(*) filter (where t.email is null or t.email = '') as null_email,
    count(*) filter (where k.email is not null) / count(*) as rate
from trials t left join known k on t.email = k.email
group by all
