-- Invoices dated in 2020-01-01 .. 2020-03-31, bounds at 00:00.
select * from invoice where invoice_date between timestamp '2020-01-01' and timestamp '2020-03-31'
