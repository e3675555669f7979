"""Sources: typed readers for the call logs and request tables, and live HTTP scans."""
