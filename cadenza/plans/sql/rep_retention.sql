-- Per support rep: buying customers supported, those with an invoice on or after 2021-01-01, and their share.
with summary as (
    select customer_id, max(invoice_date) as last_purchase
    from invoice
    where customer_id is not null
    group by customer_id
),
per_rep as (
    select sh.support_rep_id as employee_id, count(*) as buyers,
           count(*) filter (where s.last_purchase >= timestamp '2021-01-01') as active_buyers
    from shopper sh
    join summary s on s.customer_id = sh.customer_id
    where sh.support_rep_id is not null
    group by sh.support_rep_id
)
select e.employee_id, e.first_name, e.last_name, p.buyers, p.active_buyers,
       p.active_buyers::double / p.buyers::double * 100 as retention_percent
from per_rep p
join employee e on e.employee_id = p.employee_id
