SELECT id, date FROM car_sales_raw
WHERE date IS NOT NULL
  AND (NOT regexp_matches(date, '^ *[0-9]{4}-[0-9]{2}-[0-9]{2} *$')
       OR try_strptime(trim(date), '%Y-%m-%d') IS NULL)
