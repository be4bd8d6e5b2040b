UNPIVOT (SELECT count(DISTINCT COLUMNS(*)) FROM vehicles)
ON COLUMNS(*)
INTO NAME column_name VALUE distinct_values
