"""DuckDB SQL reference implementations of selected queries, used by the tests to verify query results."""

URL_VERDICTS_SQL = r"""
WITH parts AS (
    SELECT page_id, lower(url) AS address,
        translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
), sites(action, site, folder) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), patterns(pattern, regex) AS (
    VALUES ('/wp-admin/', '/wp-admin/'), ('/wp-login.php', '/wp-login\.php'), ('/cgi-bin/', '/cgi-bin/'),
        ('/checkout^', '/checkout([^a-z0-9]|$)'), ('^adserver^', '[^a-z0-9]adserver([^a-z0-9]|$)'),
        ('/ads/*^click^', '(?s)/ads/.*[^a-z0-9]click([^a-z0-9]|$)'), ('^sessionid=', '[^a-z0-9]sessionid=')
), by_site AS (
    SELECT page_id, arg_max({'rule': site || folder, 'action': action}, length(site || folder)) AS won
    FROM parts JOIN sites ON ends_with('.' || host, '.' || site) AND starts_with(path, folder)
    GROUP BY page_id
), by_pattern AS (
    SELECT page_id, arg_max(pattern, (length(pattern), pattern)) AS pattern
    FROM parts JOIN patterns ON regexp_matches(address, regex) ANTI JOIN by_site USING (page_id)
    GROUP BY page_id
)
SELECT page_id, host, path, won.rule AS rule,
    coalesce(won.action, if(pattern IS NULL, 'allow', 'block')) AS verdict, pattern
FROM parts LEFT JOIN by_site USING (page_id) LEFT JOIN by_pattern USING (page_id)
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[first : first + 4], ' ') FOR first IN range(1, greatest(len(words) - 3, 2))])
            AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS overlap
    FROM shingles AS one JOIN shingles AS other USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes AS one ON one.doc_id = a JOIN sizes AS other ON other.doc_id = b
    WHERE 100 * overlap >= 80 * (one.n_shingles + other.n_shingles - overlap)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reach JOIN links ON a = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, count(*) AS component_size
FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""

BENCHMARK_RANKINGS_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents UNION ALL SELECT NULL, item_id, text FROM benchmark
), terms AS MATERIALIZED (
    SELECT doc_id, item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), counts AS (
    SELECT doc_id, term, count(*) AS tf FROM terms WHERE doc_id IS NOT NULL GROUP BY ALL
), corpus AS (
    SELECT count(DISTINCT doc_id) AS documents, sum(tf) AS length FROM counts
), postings AS (
    SELECT doc_id, term, tf, sum(tf) OVER (PARTITION BY doc_id) AS n, count(*) OVER (PARTITION BY term) AS df
    FROM counts
), scores AS (
    SELECT item_id, postings.doc_id,
        sum(floor(1000 * ln((2 * documents + 2) / (2 * df + 1)))::BIGINT
            * (1000000000 * tf // (1000 * tf + 8 * (100 - 75 + 75 * n * documents // length))))::BIGINT AS score
    FROM terms JOIN postings USING (term), corpus WHERE item_id IS NOT NULL GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
