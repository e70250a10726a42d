-- Invoices, spend and mean invoice total per ISO day of week (1 = Monday) of the invoice date.
select cast(isodow(invoice_date) as integer) as weekday, dayname(invoice_date) as day_name,
       count(*) as invoices, cast(sum(total) as decimal(38,2)) as total_spend,
       sum(total)::double / nullif(count(total), 0) as mean_total
from invoice
group by 1, 2
