-- Quotients are cut after one extra digit by integer division, and then rounded. That avoids float error.
WITH lines AS (
    SELECT *, sales_amount = max(sales_amount) OVER () AS is_top, sales_amount = min(sales_amount) OVER () AS is_bottom
    FROM {{product_lines}}
), figures AS (
    SELECT format('{:,}.00', sum(sales_amount)::BIGINT) AS "Total Revenue",
           round(sum(price) * 1000 // nullif(count(price), 0) * 0.001, 2)::TEXT AS "Average Price",
           sum(quantity)::TEXT AS "Total Units Sold",
           max(order_number) FILTER (is_top) AS "Max Sales Order ID",
           max(order_number) FILTER (is_bottom) AS "Min Sales Order ID",
           (max(order_date) FILTER (is_top))::TEXT AS "Highest Sales Date",
           (max(order_date) FILTER (is_bottom))::TEXT AS "Lowest Sales Date",
           string_agg(DISTINCT category, ', ' ORDER BY category) FILTER (is_top) AS "Highest Sales Category",
           string_agg(DISTINCT subcategory, ', ' ORDER BY subcategory) FILTER (is_bottom) AS "Lowest Sales Subcategory"
    FROM lines
)
SELECT * FROM figures UNPIVOT INCLUDE NULLS (item_value FOR item IN (COLUMNS(*)))
