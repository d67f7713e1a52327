"""Data quality audits that report problems in raw orders and the rows cleaning would drop."""
