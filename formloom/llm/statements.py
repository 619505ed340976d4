"""Reference DuckDB SQL for some of the queries, run over views of the tables to validate the Spark results."""

EXACT_COPIES = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

NEAR_COPY_CLASSES = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), sets AS (
    SELECT doc_id, list_distinct([
        coalesce(array_to_string(words[i:i + 4], ' '), '') FOR i IN range(1, greatest(len(words) - 3, 2))
    ]) AS grams
    FROM split
), members AS MATERIALIZED (
    SELECT doc_id, len(grams) AS size, unnest(grams) AS gram FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM members a JOIN members b USING (gram)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, other FROM links
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, class_id, n_links, class_size
FROM (SELECT doc_id, min(other) AS class_id, count(*) AS class_size FROM reached GROUP BY doc_id)
JOIN (SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY doc_id) USING (doc_id)
"""

_ASCII_LOWER = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_TEXT = _ASCII_LOWER.format("coalesce(text, '')")
_TERMS = rf"regexp_extract_all({_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

URL_VERDICTS = rf"""
WITH parts AS (
    SELECT page_id, is_page, contains(url, '://') AS is_url,
        {_ASCII_LOWER.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        regexp_extract(coalesce(url, ''), '://[^?#]*\??([^#]*)', 1) AS query
    FROM (SELECT page_id, true AS is_page, url FROM pages UNION ALL SELECT NULL, false, url FROM blocklist)
), canonical AS (
    SELECT *, CASE WHEN is_url THEN
        regexp_replace(regexp_replace(string_split(host, '@')[-1], '\.?(:80|:443)?$', ''), '^www\.', '')
        || regexp_replace(regexp_replace(path, '/+', '/', 'g'), '/(index\.html?)?$', '')
        || coalesce('?' || nullif(array_to_string(list_sort([p FOR p IN string_split(query, '&')
            IF p != '' AND NOT regexp_matches(p, '(?i)^(utm_[^=]*|gclid|fbclid|msclkid|ref)(=|$)')]), '&'), ''), '')
    END AS canonical_url
    FROM parts
), ruled AS (
    SELECT *,
        coalesce(canonical_url IN (SELECT canonical_url FROM canonical WHERE NOT is_page), false) AS listed,
        CASE WHEN '.' || host LIKE '%.example.net' AND path LIKE '/en/%' THEN 'example.net/en/'
            WHEN '.' || host LIKE '%.example.com' AND path LIKE '/de/%' THEN 'example.com/de/'
            WHEN '.' || host LIKE '%.org' AND path LIKE '/fr/%' THEN 'org/fr/'
            WHEN '.' || host LIKE '%.net' AND path LIKE '/%' THEN 'net/' END AS rule
    FROM canonical WHERE is_page
)
SELECT page_id, host, path, rule,
    CASE WHEN rule IN ('net/', 'example.com/de/') OR rule IS NULL AND listed THEN 'block' ELSE 'allow' END AS verdict,
    canonical_url, listed
FROM ruled
"""

# Covers only the ``license_labels`` columns that are derived from the base phrases.
BASE_LICENSE_PHRASES = f"""
WITH split AS (
    SELECT doc_id, {_TERMS} AS words FROM documents
), found AS (
    SELECT doc_id, len(words) AS n_words, [hit FOR hit IN [{{'word': i - 1, 'label': CASE
        WHEN words[i:i + 1] = ['cc', 'by'] THEN 'cc-by'
        WHEN words[i:i + 2] = ['general', 'public', 'license'] THEN 'gpl'
        WHEN words[i:i + 2] = ['all', 'rights', 'reserved'] THEN 'reserved' END}} FOR i IN range(1, len(words))]
        IF hit.label IS NOT NULL] AS hits
    FROM split
)
SELECT doc_id, n_words, len(hits) AS n_base, hits[1].word AS first_word, hits[-1].word AS last_word,
    coalesce(array_to_string(list_sort(list_distinct([hit.label FOR hit IN hits])), ','), '') AS base_labels
FROM found
"""

BENCHMARK_MATCHES = f"""
WITH postings AS MATERIALIZED (
    SELECT doc_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df,
        sum(count(*)) OVER (PARTITION BY doc_id) AS n
    FROM (SELECT doc_id, unnest({_TERMS}) AS term FROM documents)
    GROUP BY doc_id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS docs, sum(tf) AS terms FROM postings
), scored AS (
    SELECT item_id, doc_id, CAST(sum(CAST(floor(1000 * ln((2 * docs + 2) / (2 * df + 1))) AS BIGINT)
        * (1000000000 * tf // (1000 * tf + 8 * (25 + 75 * n * docs // terms)))) AS BIGINT) AS score
    FROM (SELECT item_id, unnest({_TERMS}) AS term FROM benchmark) JOIN postings USING (term), corpus
    GROUP BY item_id, doc_id
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank,
    doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 10
"""

# Words at edit distance one share a join key once the edited position is masked. For an insertion or deletion, the
# mask character is inserted into the shorter word.
SPELLING_VARIANTS = rf"""
WITH RECURSIVE words AS MATERIALIZED (
    SELECT word, count(*) AS n
    FROM (SELECT unnest(regexp_extract_all({_TEXT}, '[a-z\xC0-\xFF]+')) AS word FROM documents)
    WHERE length(word) >= 6 GROUP BY word HAVING n >= 5
), masked AS MATERIALIZED (
    SELECT word, n, inserted, word[:place] || '?' || word[place + 2 - inserted:] AS mask
    FROM (SELECT *, unnest(range(length(word) + inserted)) AS place FROM words, (VALUES (0), (1)) edits(inserted))
), near AS (
    SELECT DISTINCT a.word, b.word AS other, b.n AS other_n
    FROM masked a JOIN masked b USING (mask) WHERE a.word != b.word
), formed AS MATERIALIZED (
    SELECT word, n, count(other) AS n_near, max(other_n) FILTER (other_n >= 5 * n) AS form_n,
        first(other ORDER BY other_n DESC, other) FILTER (other_n >= 5 * n) AS form
    FROM words LEFT JOIN near USING (word) GROUP BY word, n
), chains AS (
    SELECT word, word AS root, form AS next FROM formed
    UNION ALL
    SELECT chains.word, formed.word, formed.form FROM chains JOIN formed ON chains.next = formed.word
)
SELECT word, form, root, n, n_near, form_n FROM formed JOIN chains USING (word) WHERE next IS NULL
"""
