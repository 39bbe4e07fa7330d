SELECT name_a, name_b, together,
       together / baskets_a AS confidence_ab,
       together / baskets_b AS confidence_ba,
       together * (SELECT count(DISTINCT (client, ticket_id)) FROM {{basket_members}})
           / (baskets_a * baskets_b) AS lift
FROM {{basket_pairs}}
WHERE together >= 5
