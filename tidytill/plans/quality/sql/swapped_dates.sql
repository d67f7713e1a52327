-- uses: order_cells
SELECT
    seq, received_at, text AS order_date_text, moment AS order_date,
    try_strptime(strftime(moment, '%Y-%d-%m'), '%Y-%m-%d') AS suggested_date
FROM order_cells
WHERE field_name = 'order_date' AND layout IN ('d/M/yyyy', 'd-M-yyyy')
    AND suggested_date <= received_at AND moment NOT BETWEEN suggested_date AND received_at
