-- Customer ids with more than 20 invoices.
select customer_id, count(*) as invoices
from invoice where customer_id is not null
group by customer_id having count(*) > 20
