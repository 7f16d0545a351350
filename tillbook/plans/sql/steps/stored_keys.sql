SELECT DISTINCT report, key FROM keyed_pages WHERE key <> ''
