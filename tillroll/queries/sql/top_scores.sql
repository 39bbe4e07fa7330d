SELECT * FROM {{favourites}}
