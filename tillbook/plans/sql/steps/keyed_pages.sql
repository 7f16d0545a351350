SELECT page_id, report, created_time, CASE WHEN json_valid(properties_json) THEN properties_json END AS page,
    json_extract_string(page, if(report = 'payouts', '$."Payout ID"', '$."Order ID"') || '.title[0].text.content')
        AS key
FROM fact_pages
