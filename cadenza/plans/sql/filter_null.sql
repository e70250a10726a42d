-- Customers without a state.
select * from shopper where state is null
