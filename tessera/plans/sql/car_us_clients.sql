WITH raw AS (SELECT DISTINCT * FROM car_sales_raw),
clients AS (
    SELECT DISTINCT person_name, phone FROM raw WHERE person_name IS NOT NULL AND phone IS NOT NULL
    UNION ALL
    SELECT person_name, phone FROM raw WHERE person_name IS NULL OR phone IS NULL)
SELECT count(*) FILTER (WHERE starts_with(phone, '+1')) AS count FROM clients
