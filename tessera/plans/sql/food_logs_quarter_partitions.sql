SELECT *, year(ts)::varchar || '-Q' || quarter(ts)::varchar AS log_quarter FROM events
WHERE year(ts)::varchar || '-Q' || quarter(ts)::varchar = '2024-Q1'
