-- uses: clean_orders AS order_history, eda_summary
FROM eda_summary
