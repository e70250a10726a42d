-- Invoices with a total of at least 10.00.
select * from invoice where total >= 10.00
