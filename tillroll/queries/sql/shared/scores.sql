SELECT client, item_id, list_dot_product(c.features, p.features) AS score
FROM {{client_vectors}} AS c, {{product_vectors}} AS p
