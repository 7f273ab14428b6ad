-- Distinct rewardable products with their category.
select distinct product, sub_category
from dim_products
where subscription_type = 'subscription'
