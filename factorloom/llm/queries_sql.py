"""DuckDB reference implementations of the corpus queries expressible in SQL. They use brute-force comparison."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASED_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_TERMS = rf"regexp_extract_all({_LOWERCASED_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

JACCARD_COMPONENTS = rf"""
    WITH RECURSIVE shingles AS MATERIALIZED (
        SELECT doc_id, unnest(list_distinct(
            list_transform(range(greatest(len(words) - 2, 1)), lambda i: array_to_string(words[i + 1 : i + 3], ' '))
        )) AS shingle
        FROM (SELECT doc_id, regexp_extract_all({_LOWERCASED_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents)
        WHERE len(words) > 0
    ), sizes AS MATERIALIZED (
        SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ), links AS MATERIALIZED (
        SELECT mine, theirs FROM (
            SELECT a.doc_id AS mine, b.doc_id AS theirs, count(*) AS shared
            FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
        ) JOIN sizes a ON a.doc_id = mine JOIN sizes b ON b.doc_id = theirs
        WHERE 100 * shared >= 90 * (a.n_shingles + b.n_shingles - shared)
    ), reachable AS (
        SELECT doc_id, doc_id AS other FROM sizes
        UNION SELECT doc_id, theirs FROM reachable JOIN links ON mine = other
    )
    SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size
    FROM sizes JOIN (SELECT doc_id, min(other) AS component_id FROM reachable GROUP BY doc_id) USING (doc_id)"""

BENCHMARK_CONTAMINATION = f"""
    WITH docs AS MATERIALIZED (
        SELECT doc_id, {_TERMS} AS words FROM documents
    ), phrases AS MATERIALIZED (
        SELECT item_id::VARCHAR AS item_id, least(len(words), 10) AS size,
            unnest(list_transform(range(greatest(len(words) - 9, 1)), lambda i: words[i + 1 : i + 10])) AS phrase
        FROM (SELECT item_id, {_TERMS} AS words FROM benchmark) WHERE len(words) > 0
    ), following_words AS (
        SELECT doc_id, place,
            list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
    ), stretches AS (
        SELECT doc_id, place, ahead[1 : size] AS phrase FROM (
            SELECT *, unnest((SELECT list(DISTINCT size) FROM phrases)) AS size FROM following_words
        )
    ), hits AS (
        SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item_id)) AS items FROM (
            SELECT doc_id, item_id, unnest(range(place, place + size)) AS hit FROM stretches JOIN phrases USING (phrase)
        ) GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
        sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id)"""


def _scored_pairs_sql(table: str, query_condition: str) -> str:
    """Return CTEs that score each row matching ``query_condition`` against every other row, by brute force.

    All vectors must have the same dimension.
    """
    return f"""
        vectors AS (
            SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM {table}
            WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        ), pairs AS MATERIALIZED (
            SELECT a.vec_id AS asker, b.vec_id, a.label = b.label AS alike,
                list_dot_product(a.vector, b.vector)::BIGINT AS score
            FROM (FROM vectors WHERE {query_condition}) a JOIN vectors b ON a.vec_id <> b.vec_id
        )"""


NEAREST_EMBEDDINGS = f"""
    WITH {_scored_pairs_sql("embeddings", "vec_id % 50 = 0")}
    SELECT asker AS query_id, (row_number() OVER (PARTITION BY asker ORDER BY score DESC, vec_id))::INT AS rank,
        vec_id, score
    FROM pairs QUALIFY rank <= 5"""


def hard_negatives_sql(table: str, anchor_condition: str) -> str:
    """Return reference SQL for ``mine_hard_negatives`` with default settings, given a table and an anchor filter."""
    return f"""
        WITH {_scored_pairs_sql(table, anchor_condition)}, positives AS (
            FROM pairs WHERE alike QUALIFY row_number() OVER (PARTITION BY asker ORDER BY score DESC, vec_id) <= 5
        )
        SELECT asker AS anchor_id, p.vec_id AS positive_id,
            (row_number() OVER (PARTITION BY asker, p.vec_id ORDER BY n.score DESC, n.vec_id))::INT AS rank,
            n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
        FROM positives p JOIN pairs n USING (asker)
        WHERE NOT n.alike AND 100 * n.score BETWEEN 30 * p.score AND 90 * p.score QUALIFY rank <= 10"""
