-- Invoices with their customer's home country.
select inv.invoice_id, inv.customer_id, inv.billing_country, sh.country
from invoice inv join shopper sh on sh.customer_id = inv.customer_id
