-- Distinct (customer_id, billing_country) pairs of invoices.
select customer_id, billing_country from invoice group by customer_id, billing_country
