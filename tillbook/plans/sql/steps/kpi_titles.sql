SELECT (CASE WHEN json_valid(properties_json) THEN properties_json END) ->> '$.ID.title[0].text.content' AS title
FROM kpi_pages
