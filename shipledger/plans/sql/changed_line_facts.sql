-- Silver as a first build from the changed sources would give it.
WITH raw_lineitem AS (${changed_lineitem}), raw_orders AS (${changed_orders}), raw_supplier AS (${changed_supplier})
SELECT * FROM (${silver_line_facts})
