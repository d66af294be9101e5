SELECT report_date, cafe_name, type FROM cafe_reports
WHERE type IS NULL OR type NOT IN ('coffee_shop', 'restaurant', 'bar', 'pizzeria')
