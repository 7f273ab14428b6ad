-- Per local order day: distinct orders, those loaded more than a day late, and the largest lag in hours.
with orders as (select distinct * from tracking_orders),
lags as (select id, dt, epoch_us(loaded_at) - epoch_us(dt + interval 7 hour) as lag_us from orders)
select cast(dt as date) as day, count(*) as orders,
    count(*) filter (where lag_us > 24 * 3600000000) as late,
    max(lag_us) / 3600000000.0 as max_lag_hours
from lags
group by all
