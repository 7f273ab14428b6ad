-- Every distinct stored email with its trimmed, lower-cased form.
select email, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) as email_norm
from (select email from tracking_orders union select email from billing_customer)
where email is not null
