-- uses: parsed_orders
SELECT seq, signup_date, order_date, strftime(order_date, '%Y-%m') AS order_month FROM parsed_orders
