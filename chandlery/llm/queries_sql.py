"""DuckDB SQL reference implementations of the exact corpus queries."""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT query.vec_id AS query_id,
           other.vec_id,
           list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id,
       score
FROM scores
QUALIFY rank <= 20
"""

URL_VERDICTS = """
WITH rules(host, path, verdict) AS (
    VALUES ('com', '/', 'allow'),
           ('example.com', '/en/', 'block'),
           ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'),
           ('net', '/fr/', 'block')
),
parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
fitted AS (
    SELECT *,
           (SELECT arg_max({'name': rules.host || rules.path, 'verdict': verdict},
                           length(rules.host || rules.path))
            FROM rules
            WHERE ends_with('.' || parsed.host, '.' || rules.host)
              AND starts_with(parsed.path, rules.path)) AS site,
           CASE WHEN contains(path, '/wp-admin/') THEN '**/wp-admin/'
                WHEN contains(path, '/login/') THEN '**/login/'
                WHEN contains(host, 'casino') THEN '*casino*'
                WHEN contains(path, '/cart/') THEN '**/cart/'
                WHEN contains(host, 'pills') THEN '*pills*'
                WHEN contains(host, 'porn') THEN '*porn*'
                WHEN contains(host, 'spam') THEN '*spam*' END AS junk
    FROM parsed
)
SELECT page_id,
       host,
       path,
       site.name AS rule,
       coalesce(site.verdict, if(junk IS NULL, 'allow', 'block')) AS verdict,
       if(site IS NULL, junk, NULL) AS junk_rule
FROM fitted
"""

EXACT_DUPLICATES = r"""
WITH texts AS (
    SELECT doc_id,
           length(coalesce(text, '')) AS chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS normalised
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER best_first AS keep_id,
       count(*) OVER (PARTITION BY normalised) AS group_size,
       row_number() OVER best_first = 1 AS kept,
       sha256(normalised) AS text_sha256
FROM texts
WINDOW best_first AS (PARTITION BY normalised ORDER BY chars DESC, doc_id NULLS LAST)
"""
