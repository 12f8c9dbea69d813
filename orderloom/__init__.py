"""Order analytics on Spark: builds validated marts and business reports from landed CSV files."""
