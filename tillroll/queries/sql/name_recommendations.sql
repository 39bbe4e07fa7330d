SELECT client, rank, item_id, name, score FROM {{favourites}} JOIN {{saved_names}} USING (item_id)
