-- First and last invoice time per billing country.
select billing_country, min(invoice_date) as first_invoice, max(invoice_date) as last_invoice
from invoice group by billing_country
