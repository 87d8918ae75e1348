WITH g AS (
  SELECT purchase_id,
         min(purchase_id) OVER w AS first_purchase_id,
         count(*) OVER w AS copies
  FROM purchase
  WINDOW w AS (PARTITION BY package_id, client_id, event_id, purchase_date, athlete, age,
                            category, division, team, races, payment_method)
)
SELECT purchase_id, first_purchase_id, copies FROM g WHERE copies > 1
