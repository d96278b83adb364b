"""DuckDB reference queries for the corpus jobs, covering the output columns expressible in SQL."""

EXACT_NEIGHBOURS = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v) AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 20
"""

LICENCE_PHRASES = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded
), runs AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w AS two,
           two || ' ' || lead(word, 2) OVER w AS three
    FROM numbered WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), places AS (
    SELECT doc_id, place,
           CASE WHEN two = 'cc by' THEN 'cc-by'
                WHEN three = 'general public license' THEN 'gpl'
                WHEN three = 'all rights reserved' THEN 'reserved' END AS label
    FROM runs WHERE label IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
), judged AS (
    SELECT *, strlen(payload) >= 1000 AND page_id <> original AS revisit FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN revisit THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN revisit THEN original END AS refers_to
FROM judged
"""

URL_RULE_VERDICTS = """
WITH rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, r.verdict
FROM parts p LEFT JOIN rules r
  ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

RANKED_DOCUMENTS = r"""
WITH texts AS (
    SELECT true AS is_document, doc_id AS id, text FROM documents
    UNION ALL SELECT DISTINCT false, item_id, text FROM benchmark
), counted AS (
    SELECT is_document, id, term, count(*) AS tf FROM (
        SELECT is_document, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM texts
    ) GROUP BY ALL
), corpus AS (
    SELECT count(DISTINCT id) AS n_documents, sum(tf) AS total_length FROM counted WHERE is_document
), postings AS (
    SELECT id AS doc_id, term, tf,
           count(*) OVER (PARTITION BY term) AS df, sum(tf) OVER (PARTITION BY id) AS length
    FROM counted WHERE is_document
), scored AS (
    SELECT i.id AS item_id, doc_id, sum(
        i.tf * floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT * (1000000000 * p.tf
            // (1000 * p.tf + 12 * (75 + 25 * length * n_documents // total_length)))
    )::BIGINT AS score
    FROM counted i JOIN postings p USING (term), corpus WHERE NOT is_document GROUP BY ALL
)
SELECT item_id,
       (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank,
       doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 20
"""

DEDUPLICATED_LINES = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS place FROM split)
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""
