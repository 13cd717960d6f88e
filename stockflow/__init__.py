"""Stock, sales and branch-network analytics for a retail network, as PySpark jobs."""
