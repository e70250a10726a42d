-- Invoices and invoices with a customer, per billing country.
select billing_country, count(*) as invoices, count(customer_id) as with_customer
from invoice group by billing_country
