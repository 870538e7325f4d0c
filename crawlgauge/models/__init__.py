"""Statistical models of page speed and page weight, fitted with Spark MLlib."""
