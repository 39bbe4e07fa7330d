SELECT item_id, features::DOUBLE[] AS features
FROM product_factors
WHERE len(features) = 10 AND len([x FOR x IN features IF isfinite(x)]) = 10
