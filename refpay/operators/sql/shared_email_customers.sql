-- Normalised billing emails held by several customer ids, with the earliest customer.
with c as (
    select id, created, nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') as email_norm
    from billing_customer
)
select email_norm, count(distinct id) as customers, arg_min(id, (created, id)) as first_customer
from c
where email_norm is not null
group by email_norm
having count(distinct id) >= 2
