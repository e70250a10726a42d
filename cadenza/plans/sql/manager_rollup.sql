-- Per employee: own customers' invoices and spend, and those of its whole reporting line below it.
with recursive chain(manager_id, employee_id) as (
    select employee_id, employee_id from employee
    union
    select e.reports_to, c.employee_id
    from chain c join employee e on e.employee_id = c.manager_id
    where e.reports_to is not null
),
per_rep as (
    select sh.support_rep_id as employee_id, count(*) as direct_invoices, sum(inv.total) as direct_spend
    from invoice inv join shopper sh on sh.customer_id = inv.customer_id
    where sh.support_rep_id is not null
    group by sh.support_rep_id
),
team as (
    select c.manager_id, count(*) as team_size, coalesce(sum(p.direct_invoices), 0) as team_invoices,
           sum(p.direct_spend) as team_spend
    from chain c left join per_rep p on p.employee_id = c.employee_id
    group by c.manager_id
)
select e.employee_id, e.first_name, e.last_name, e.title, t.team_size,
       coalesce(p.direct_invoices, 0) as direct_invoices, cast(p.direct_spend as decimal(38,2)) as direct_spend,
       cast(t.team_invoices as bigint) as team_invoices, cast(t.team_spend as decimal(38,2)) as team_spend
from employee e
left join team t on t.manager_id = e.employee_id
left join per_rep p on p.employee_id = e.employee_id
