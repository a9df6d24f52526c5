"""DuckDB reference query for the expected contents of the flat table exports."""

EXPORT_FORMATS = """
SELECT export_name, id, if(export_name LIKE 'json%', nombre, nullif(nombre, '')) AS nombre, zona
FROM (
    SELECT *, unnest(['csv', 'csv_compact', 'json', 'json_compact', 'xml', 'xml_compact']) AS export_name FROM datosloc
)"""
