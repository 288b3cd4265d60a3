"""Readers: landed tables, record streams, broker topics, the typed JSON stream table, catalogs and JDBC."""
