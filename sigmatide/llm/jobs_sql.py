"""DuckDB reference queries for the corpus jobs that can be expressed in SQL. Tests compare job output against them."""

_WORDS_CTE = r"""
words AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        list_transform(words, lambda word: translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
            AS lowered
    FROM documents
)"""

_REACHABILITY_CTE = f"""
WITH RECURSIVE {_WORDS_CTE},
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(range(1, greatest(len(lowered) - 4, 1) + 1),
        lambda first: array_to_string(lowered[first:first + 4], ' '))) AS shingle
    FROM words WHERE len(lowered) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (
    SELECT one.doc_id AS one, other.doc_id AS other, count(*) AS common
    FROM shingles one JOIN shingles other USING (shingle) WHERE one.doc_id <> other.doc_id GROUP BY ALL
),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= {{percent}} * (a.n_shingles + b.n_shingles - common)
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM sizes
    UNION SELECT doc_id, other FROM reach JOIN links ON reached = one
)"""

NEAR_DUPLICATE_COMPONENTS = f"""{_REACHABILITY_CTE.format(percent=80)}
SELECT doc_id, n_shingles, min(reached) AS component_id, (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""

NEAR_COPY_GROUPS = f"""{_REACHABILITY_CTE.format(percent=85)}
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""

UNIGRAM_SCORES = f"""
WITH {_WORDS_CTE},
tokens AS (SELECT doc_id, unnest(list_append(lowered, ' ')) AS token FROM words),
counts AS (SELECT token, count(*) AS n FROM tokens WHERE doc_id NOT IN (SELECT doc_id FROM held_out) GROUP BY ALL),
totals AS (SELECT sum(n)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts)
SELECT doc_id, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
    sum(log10((coalesce(n, 0) + 0.1) / (train_tokens + 0.1 * (vocabulary + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL
"""

_TERM_EXPR = r"""unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term"""

BEST_MATCHES = f"""
WITH counts AS (SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERM_EXPR} FROM documents) GROUP BY ALL),
asked AS (SELECT DISTINCT item_id, {_TERM_EXPR} FROM benchmark),
lengths AS (SELECT doc_id, sum(tf)::BIGINT AS terms FROM counts GROUP BY ALL),
corpus AS (SELECT count(*) AS all_documents, sum(terms)::BIGINT AS all_terms FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * all_documents + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM counts, corpus GROUP BY term, all_documents
),
norms AS (SELECT doc_id, 10 + 90 * terms * all_documents // all_terms AS norm FROM lengths, corpus),
scores AS (
    SELECT item_id, doc_id, sum(weight * (1000000000 * tf // (1000 * tf + 8 * norm)))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN counts USING (term) JOIN norms USING (doc_id) GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
