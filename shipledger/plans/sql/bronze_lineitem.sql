-- Bronze holds its source unchanged.
SELECT * FROM raw_lineitem
