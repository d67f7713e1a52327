"""Master data from raw orders: golden records and entity resolution for customers and products."""
