WITH chosen AS (
    SELECT fetch_seq, utm_campaign, referring_site,
        lower(coalesce(referring_site, '')) AS site,
        CASE
            WHEN utm_source <> '' THEN [utm_source, if(utm_medium = '', 'unknown', utm_medium), utm_source]
            WHEN site = '' OR contains(site, 'shopify.com') THEN ['direct', 'direct', 'direct']
            WHEN contains(site, 'google') AND contains(site, 'search') THEN ['organic', 'organic', 'google']
            WHEN contains(site, 'google') THEN ['paid_search', 'cpc', 'google']
            WHEN regexp_matches(site, 'facebook|fb|meta\.com') THEN ['social', 'social', 'facebook']
            WHEN contains(site, 'instagram') THEN ['social', 'social', 'instagram']
            WHEN contains(site, 'youtube') THEN ['social', 'social', 'youtube']
            WHEN regexp_matches(site, 'email|newsletter') THEN ['email', 'email', 'email']
            ELSE ['referral', 'referral', site]
        END AS found,
        CASE
            WHEN contains(lower(source_name), 'web') THEN [if(found[1] = 'direct', 'web', found[1]), found[2], found[3]]
            WHEN contains(lower(source_name), 'pos') THEN ['pos', 'offline', 'point_of_sale']
            ELSE found
        END AS channel
    FROM table_orders JOIN copy_tags USING (fetch_seq)
)
SELECT fetch_seq, channel[1] AS traffic_source, channel[2] AS medium, channel[3] AS source_details, utm_campaign,
    if(channel[1] = 'referral', coalesce(referring_site, ''), '') AS referral_website
FROM chosen
