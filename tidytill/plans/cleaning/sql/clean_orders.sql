-- uses: cleaned_loads
SELECT * EXCLUDE (seq, load_month) FROM cleaned_loads
