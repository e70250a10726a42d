-- Every customer with each of its invoice ids, NULL when none.
select sh.customer_id, inv.invoice_id
from shopper sh left join invoice inv on inv.customer_id = sh.customer_id
