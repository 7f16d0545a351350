SELECT * EXCLUDE (page_id, is_latest) FROM scan_kpi_pages WHERE is_latest
