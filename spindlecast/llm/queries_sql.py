"""DuckDB equivalents of the `queries` that can be expressed in SQL. They read views named after the input tables."""

ARCHIVE_INDEX = """
WITH payloads AS (
    SELECT page_id, url, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages),
digests AS (SELECT *, unhex(sha1(payload))::BIT::VARCHAR AS bits FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(list_transform(
           regexp_extract_all(bits, '.{5}'), lambda five: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || five)::INT + 1]
       ), '') AS payload_digest,
       if(page_id = first_id, 'response', 'revisit') AS record_type, nullif(first_id, page_id) AS refers_to,
       coalesce(nullif(url, ''), 'about:blank') AS url
FROM digests
"""

NEAR_DUPLICATE_CLUSTERS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                      '[^\x20\x09-\x0D]+') AS words
    FROM documents),
numbered AS (SELECT doc_id, generate_subscripts(words, 1) AS place, len(words) AS n, unnest(words) AS word FROM split),
shingles AS (
    SELECT DISTINCT doc_id,
           string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place
                                       ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
    FROM numbered QUALIFY place <= greatest(n - 3, 1)),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
shared AS (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
           FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 85 * (a.n_shingles + b.n_shingles - n)),
reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reached JOIN links ON member = one)
SELECT doc_id, n_shingles, min(member) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY 1, 2
"""
