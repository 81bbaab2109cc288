"""DuckDB equivalents of this package's named queries, where they can be expressed in SQL."""

EXACT_COPIES = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

# Covers only the rule-based URL verdicts; the verdict is null when no rule matches.
PAGE_RULES = """
WITH rules(verdict, domain, prefix) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
        ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
),
addresses AS (
    SELECT page_id, if(contains(url, '://'), url[instr(url, '://') + 3:], '') AS rest,
        split_part(split_part(rest, '?', 1), '#', 1) AS address,
        split_part(address, '/', 1) AS name, address[length(name) + 1:] AS path,
        translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
)
SELECT DISTINCT ON (page_id) page_id, host, path, domain || prefix AS rule, verdict
FROM addresses
LEFT JOIN rules ON (host = domain OR ends_with(host, '.' || domain)) AND starts_with(path, prefix)
ORDER BY length(rule) DESC
"""
