-- Per buying customer: first-invoice month, invoices and spend strictly after the first instant.
with firsts as (
    select sh.customer_id, min(inv.invoice_date) as first_at
    from shopper sh join invoice inv on inv.customer_id = sh.customer_id
    group by sh.customer_id
)
select f.customer_id, strftime(f.first_at, '%Y-%m') as acquisition_month,
       count(later.invoice_id) as purchases_after_acquisition,
       cast(sum(later.total) as decimal(38,2)) as total_spending_after_acquisition
from firsts f
left join invoice later on later.customer_id = f.customer_id and later.invoice_date > f.first_at
group by f.customer_id, f.first_at
