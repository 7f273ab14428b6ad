-- Affiliate codes that differ only by case or surrounding spaces.
with refs as (
{extract_referrer}
)
select lower(regexp_replace(referrer_id, '^\s+|\s+$', '', 'g')) as canonical,
    count(distinct referrer_id) as variants,
    count(*) as orders
from refs
where referrer_id is not null
group by 1
having count(distinct referrer_id) >= 2
