-- Each delivered text line with its trimmed fields and its outcome. Positions count from 1.
WITH records AS (
    SELECT record_id, file_name, [nullif(trim(field, ' '), '') FOR field IN string_split(line_text, '|')] AS fields
    FROM lineitem_files
),
typed_columns(place, name, kind) AS (
    VALUES (1, 'l_orderkey', 'bigint'), (2, 'l_partkey', 'bigint'), (3, 'l_suppkey', 'bigint'),
           (4, 'l_linenumber', 'int'), (5, 'l_quantity', 'decimal'), (6, 'l_extendedprice', 'decimal'),
           (7, 'l_discount', 'decimal'), (8, 'l_tax', 'decimal'),
           (11, 'l_shipdate', 'date'), (12, 'l_commitdate', 'date'), (13, 'l_receiptdate', 'date')
),
faults AS (
    SELECT record_id, arg_min(name, place) AS fault
    FROM (SELECT record_id, unnest(fields) AS field, generate_subscripts(fields, 1) AS place FROM records)
    JOIN typed_columns USING (place)
    WHERE field IS NOT NULL AND NOT CASE kind
        WHEN 'bigint' THEN field SIMILAR TO '-?[0-9]+' AND try_cast(field AS BIGINT) IS NOT NULL
        WHEN 'int' THEN field SIMILAR TO '-?[0-9]+' AND try_cast(field AS INTEGER) IS NOT NULL
        WHEN 'decimal' THEN field SIMILAR TO '-?[0-9]+([.][0-9]+)?' AND try_cast(field AS DECIMAL(18, 2)) IS NOT NULL
        ELSE field SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}' AND (year(try_cast(field AS DATE)) > 0 IS TRUE)
    END
    GROUP BY ALL
)
SELECT records.*, if(len(fields) <> 16, 'field_count', coalesce(fault, 'accepted')) AS outcome
FROM records LEFT JOIN faults USING (record_id)
