-- Invoices of at least 10.00 and below, per billing country.
select billing_country,
       count(*) filter (where total >= 10.00) as large_invoices,
       count(*) filter (where total < 10.00) as small_invoices
from invoice group by billing_country
