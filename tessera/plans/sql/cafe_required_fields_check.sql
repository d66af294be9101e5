SELECT report_date, cafe_name, 'cafe_name' AS "column" FROM cafe_reports WHERE cafe_name IS NULL
UNION ALL SELECT report_date, cafe_name, 'longitude' FROM cafe_reports WHERE longitude IS NULL
UNION ALL SELECT report_date, cafe_name, 'latitude' FROM cafe_reports WHERE latitude IS NULL
UNION ALL SELECT report_date, cafe_name, 'type' FROM cafe_reports WHERE type IS NULL
