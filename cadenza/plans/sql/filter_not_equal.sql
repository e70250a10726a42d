-- Invoices billed to a country other than 'USA'.
select * from invoice where billing_country <> 'USA'
