SELECT client, features::DOUBLE[] AS features
FROM client_factors
WHERE len(features) = 10 AND len([x FOR x IN features IF isfinite(x)]) = 10
