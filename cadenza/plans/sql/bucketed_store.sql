-- Invoices not paid exactly, with the value of their distinct lines.
with sold as (
    select invoice_id, sum(quantity * unit_price) as line_total
    from (select distinct * from invoice_line) group by invoice_id
), paid as (
    select invoice_id, sum(amount) as paid from payment group by invoice_id
)
select inv.invoice_id, inv.customer_id, inv.total,
       cast(coalesce(s.line_total, 0) as decimal(38,2)) as line_total,
       cast(coalesce(p.paid, 0) as decimal(38,2)) as paid,
       cast(inv.total - coalesce(p.paid, 0) as decimal(38,2)) as open_amount
from invoice inv
left join sold s on s.invoice_id = inv.invoice_id
left join paid p on p.invoice_id = inv.invoice_id
where inv.total is null or inv.total <> coalesce(p.paid, 0)
