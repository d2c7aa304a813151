"""Reading raw tables: declared schemas, range reads and folder scans."""
