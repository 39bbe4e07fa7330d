-- Whether "item" is complete and no placeholder.
item.units IS NOT NULL AND item.amount IS NOT NULL AND NOT contains(item.name, 'None')
