FROM src_orders
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC NULLS LAST, order_status DESC NULLS LAST, order_amount DESC NULLS LAST,
             order_ts DESC NULLS LAST, customer_id DESC NULLS LAST, currency_code DESC NULLS LAST,
             country_code DESC NULLS LAST
) = 1
