-- The facts that the dropped lines yield against the changed orders and suppliers.
WITH raw_lineitem AS (${dropped_line_quarantine}),
     raw_orders AS (${changed_orders}),
     raw_supplier AS (${changed_supplier})
SELECT * FROM (${silver_line_facts})
