SELECT date, platform, metric_type, p[1] AS property, p[2] AS kind, p[3] AS text_value, p[4] AS number_value
FROM (
    SELECT *, unnest([
        ('Date', 'date', date::VARCHAR, NULL),
        ('Platform', 'select', platform, NULL),
        ('Metric Type', 'select', metric_type, NULL),
        ('Category', 'select', category, NULL),
        ('Subcategory', 'select', subcategory, NULL),
        ('Amount', 'number', NULL, amount),
        ('Description', 'rich_text', description, NULL)
    ]) AS p
    FROM platform_metrics
)
