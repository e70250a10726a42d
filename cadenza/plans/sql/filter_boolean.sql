-- Invoices undated or dated before 2017.
select * from invoice where invoice_date is null or invoice_date < timestamp '2017-01-01'
