-- Invoices billed to 'USA' exactly.
select * from invoice where billing_country = 'USA'
