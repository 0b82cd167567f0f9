"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

BENCHMARK_DECONTAMINATION = r"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT DISTINCT CAST(item_id AS VARCHAR) AS item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM benchmark
), item_words AS (
    SELECT item_id, hash(words) AS wording, least(len(words), 13) AS width,
        unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM items
), windows AS (
    SELECT item_id, wording, width, place, list(word) OVER onward AS phrase
    FROM item_words
    WINDOW onward AS (
        PARTITION BY item_id, wording ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY len(phrase) = width
), doc_words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), phrases AS (
    SELECT doc_id, place, list(word) OVER onward AS phrase
    FROM doc_words
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), occurrences AS (
    SELECT p.doc_id, p.place, w.item_id, w.wording, w.width, p.place - w.place AS shift
    FROM (
        SELECT doc_id, place, phrase[1:width] AS phrase
        FROM phrases, (SELECT DISTINCT width FROM windows)
    ) p JOIN windows w USING (phrase)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS word FROM occurrences)
    GROUP BY doc_id
), matches AS (
    SELECT doc_id, count(*) + width - 1 AS length
    FROM (
        SELECT *, place - row_number() OVER (
            PARTITION BY doc_id, item_id, wording, shift ORDER BY place) AS run
        FROM occurrences)
    GROUP BY doc_id, item_id, wording, shift, run, width
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated,
    coalesce((SELECT max(length) FROM matches m WHERE m.doc_id = docs.doc_id), 0) AS longest_match
FROM docs LEFT JOIN hits USING (doc_id)
"""

ARCHIVE_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), firsts AS (
    SELECT *, CASE WHEN payload_bytes >= 100
        THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM firsts
"""

LEXICAL_SEARCH = r"""
WITH doc_terms AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term
    FROM documents
), item_terms AS (
    SELECT item_id, text, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT DISTINCT item_id, text FROM benchmark)
), lengths AS (
    SELECT doc_id, 25 + 75 * count(*) * count(*) OVER () // sum(count(*)) OVER () AS m
    FROM doc_terms GROUP BY doc_id
), postings AS (
    SELECT doc_id, term, count(*) AS tf, CAST(floor(1000 * ln(
        (2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)
    )) AS BIGINT) AS w
    FROM doc_terms GROUP BY doc_id, term
), scores AS (
    SELECT item_id, text, doc_id,
        CAST(sum(w * (1000000000 * tf // (1000 * tf + 8 * m))) AS BIGINT) AS score
    FROM item_terms JOIN postings USING (term) JOIN lengths USING (doc_id)
    GROUP BY item_id, text, doc_id
)
SELECT item_id,
    CAST(row_number() OVER (PARTITION BY item_id, text ORDER BY score DESC, doc_id) AS INT) AS rank,
    doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
