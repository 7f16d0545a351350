-- Percent escapes are cut into UTF-8 sequences, whole or broken, and each is decoded on its own.
WITH pairs AS (
    SELECT fetch_seq, generate_subscripts(parts, 1) AS place, unnest(parts) AS pair
    FROM (
        SELECT fetch_seq, split(regexp_extract(split_part(landing_site, '#', 1), '(?s)\?(.*)', 1), '&') AS parts
        FROM table_orders
    )
), decoded AS (
    SELECT fetch_seq, place, [
        array_to_string([
            if(piece SIMILAR TO '%.+', coalesce(try(url_decode(piece)), chr(65533)), replace(piece, '+', ' '))
            FOR piece IN regexp_extract_all(side, replace(
                '(?i)%(?:c[2-9a-f]|dh)%[89ab]h'
                || '|(?:%e0%[ab]h|%e[1-9abcef]%[89ab]h|%ed%[89]h)(?:%[89ab]h)?'
                || '|(?:%f0%[9ab]h|%f[1-3]%[89ab]h|%f4%8h)(?:%[89ab]h){0,2}'
                || '|%hh|%|[^%]+', 'h', '[0-9a-f]'))
        ], '')
        FOR side IN [split_part(pair, '=', 1), substr(pair, strpos(pair, '=') + 1)]
    ] AS sides
    FROM pairs
    WHERE pair SIMILAR TO '(?s)[^=]*=.+'
), firsts AS (
    SELECT fetch_seq,
        bool_or(sides[1] = 'fbclid') AS clicked,
        arg_min(sides[2], place) FILTER (sides[1] = 'utm_source') AS source,
        arg_min(sides[2], place) FILTER (sides[1] = 'utm_medium') AS medium,
        arg_min(sides[2], place) FILTER (sides[1] = 'utm_campaign') AS campaign,
        arg_min(sides[2], place) FILTER (sides[1] = 'utm_content') AS content,
        arg_min(sides[2], place) FILTER (sides[1] = 'utm_term') AS term
    FROM decoded
    GROUP BY fetch_seq
)
SELECT fetch_seq,
    coalesce(source, if(clicked, 'facebook', '')) AS utm_source,
    coalesce(medium, if(clicked, 'social', '')) AS utm_medium,
    coalesce(campaign, if(clicked, 'facebook_organic', '')) AS utm_campaign,
    coalesce(content, '') AS utm_content,
    coalesce(term, '') AS utm_term
FROM table_orders LEFT JOIN firsts USING (fetch_seq)
