-- Key health of the raw sources: rows, NULL keys, repeated keys, exact repeated rows.
select 'tracking_orders' as table_name, 'id' as key_column, count(*) as rows,
    count(*) filter (where id is null) as null_keys,
    (select count(*) from (select id from tracking_orders where id is not null group by id having count(*) > 1)) as repeated_keys,
    count(*) - (select count(*) from (select distinct * from tracking_orders)) as exact_repeats
from tracking_orders
union all
select 'billing_customer', 'id', count(*), count(*) filter (where id is null),
    (select count(*) from (select id from billing_customer where id is not null group by id having count(*) > 1)),
    count(*) - (select count(*) from (select distinct * from billing_customer))
from billing_customer
union all
select 'subscription_history', 'id', count(*), count(*) filter (where id is null),
    (select count(*) from (select id from subscription_history where id is not null group by id having count(*) > 1)),
    count(*) - (select count(*) from (select distinct * from subscription_history))
from subscription_history
union all
select 'subscription_item', 'id', count(*), count(*) filter (where id is null),
    (select count(*) from (select id from subscription_item where id is not null group by id having count(*) > 1)),
    count(*) - (select count(*) from (select distinct * from subscription_item))
from subscription_item
union all
select 'invoice', 'id', count(*), count(*) filter (where id is null),
    (select count(*) from (select id from invoice where id is not null group by id having count(*) > 1)),
    count(*) - (select count(*) from (select distinct * from invoice))
from invoice
union all
select 'dim_products', 'product', count(*), count(*) filter (where product is null),
    (select count(*) from (select product from dim_products where product is not null group by product having count(*) > 1)),
    count(*) - (select count(*) from (select distinct * from dim_products))
from dim_products
