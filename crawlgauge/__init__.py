"""Web-crawl analytics on Spark: monthly loads, quality gates, metric and technology reports."""
