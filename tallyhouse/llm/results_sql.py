"""DuckDB reference queries that define the exact expected results of this package's jobs with default parameters."""

WORDS_SQL = r"""
SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words
FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
"""

JACCARD_COMPONENTS_SQL = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id,
        string_agg(translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' ')
            OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM ({WORDS_SQL})
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT here, there
    FROM (
        SELECT a.doc_id AS here, b.doc_id AS there, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle)
        GROUP BY ALL
    ) JOIN sizes a ON a.doc_id = here JOIN sizes b ON b.doc_id = there
    WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
), reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION
    SELECT doc_id, there FROM reached JOIN links ON member = here
)
SELECT doc_id, n_shingles, min(member) AS component_id, count(*) AS component_size
FROM sizes JOIN reached USING (doc_id)
GROUP BY ALL
"""

REPEATED_WORD_REMOVAL_SQL = f"""
WITH passages AS (
    SELECT *, string_agg(word, ' ')
        OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS passage
    FROM ({WORDS_SQL})
), starts AS (
    SELECT doc_id, place, word, place + 34 <= n_words AND count(*) OVER (PARTITION BY passage) > 1 AS is_repeated
    FROM passages
), judged AS (
    SELECT *, bool_or(is_repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS is_removed
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""

# Mines triplets from the `labelled` relation (vec_id, embedding, label), which the enclosing query must define.
MINE_LABELLED_SQL = """
WITH vectors AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM labelled
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT a.vec_id AS anchor_id, v.vec_id, a.label = v.label AS is_kin,
        list_inner_product(a.vector, v.vector)::BIGINT AS score
    FROM vectors a JOIN vectors v ON a.vec_id <> v.vec_id
    WHERE a.vec_id % 100 = 0
), positives AS (
    FROM scores WHERE is_kin QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, p.vec_id AS positive_id,
    (row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id))::INT AS rank,
    n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scores n USING (anchor_id)
WHERE NOT n.is_kin AND 100 * n.score BETWEEN 30 * p.score AND 90 * p.score
QUALIFY rank <= 10
"""

HARD_NEGATIVES_SQL = f"WITH labelled AS (FROM embeddings) FROM ({MINE_LABELLED_SQL})"

WORD_OCCURRENCES_SQL = r"""
SELECT doc_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z\x{C0}-\x{FF}]+')) AS word
FROM documents
"""

# Groups spelling variants in the `occurrences` relation, which the enclosing query must define. Two words are
# neighbours if their edit distance is 1: a single deletion, insertion or substitution.
GROUP_OCCURRENCES_SQL = """
WITH RECURSIVE vocabulary AS (
    SELECT word, count(*) AS n FROM occurrences WHERE length(word) >= 5 GROUP BY word HAVING n >= 3
), gaps AS (
    SELECT word, place, word[:place - 1] || word[place + 1:] AS rest
    FROM (SELECT word, unnest(generate_series(1, length(word))) AS place FROM vocabulary)
), pairs AS (
    SELECT a.word, b.word AS near FROM gaps a JOIN gaps b USING (place, rest) WHERE a.word <> b.word
    UNION SELECT word, rest FROM gaps WHERE rest IN (SELECT word FROM vocabulary)
    UNION SELECT rest, word FROM gaps WHERE rest IN (SELECT word FROM vocabulary)
), words AS (
    SELECT v.word, v.n, count(near) AS n_near, if(max(o.n) >= 2 * v.n, max(o.n), NULL) AS form_n,
        if(form_n IS NULL, NULL, first(near ORDER BY o.n DESC, near)) AS form
    FROM vocabulary v LEFT JOIN pairs USING (word) LEFT JOIN vocabulary o ON o.word = near
    GROUP BY v.word, v.n
), roots AS (
    SELECT word, word AS root FROM words WHERE form IS NULL
    UNION ALL
    SELECT w.word, root FROM roots r JOIN words w ON w.form = r.word
)
SELECT word, form, root, n, n_near, form_n FROM words JOIN roots USING (word)
"""

SPELLING_VARIANTS_SQL = (
    f"WITH occurrences AS ({WORD_OCCURRENCES_SQL}) FROM ({GROUP_OCCURRENCES_SQL})"
)
