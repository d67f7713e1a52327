-- uses: export_records AS written_orders, cleaned_loads
SELECT o.* EXCLUDE (seq, load_month), file_id, line_no, f['coupon_code'] AS coupon_code
FROM cleaned_loads AS o JOIN export_fields ON seq = [file_id, line_no]
