"""Jobs that modify stored tables or publish files. All are safe to retry after a failure."""
