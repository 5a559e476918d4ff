SELECT * FROM providers WHERE contains(lower(provider_name), 'radiology')
