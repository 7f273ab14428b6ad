-- Order ids delivered more than once, and whether the copies agree.
select id, count(*) as copies,
    (select count(*) from (select distinct * from tracking_orders t2 where t2.id = t.id)) as distinct_versions,
    min(loaded_at) as first_loaded, max(loaded_at) as last_loaded
from tracking_orders t
group by id
having count(*) > 1
