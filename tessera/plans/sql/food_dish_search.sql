SELECT object_id, name FROM dishes WHERE starts_with(name, 'salat')
