SELECT date, measure, s.value AS stored_value, c.value AS current_value
FROM (
    UNPIVOT (SELECT date, COLUMNS(* EXCLUDE (date))::DECIMAL(18, 2) FROM stored_kpis)
    ON COLUMNS(* EXCLUDE (date)) INTO NAME measure VALUE value
) AS s JOIN (
    UNPIVOT (SELECT date, COLUMNS(* EXCLUDE (date))::DECIMAL(18, 2) FROM computed_kpis)
    ON COLUMNS(* EXCLUDE (date)) INTO NAME measure VALUE value
) AS c USING (date, measure)
WHERE s.value <> c.value
