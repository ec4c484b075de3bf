"""DuckDB equivalents of the reports in `queries` that can be expressed in SQL."""


def training_triples_sql(table: str) -> str:
    """Return SQL that mines training triples from an embeddings table by scoring every anchor against every row."""
    return f"""
WITH usable AS (
    SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS vector
    FROM {table}
    WHERE label IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS (
    SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor.label = other.label AS same_label,
           coalesce(list_sum(list_transform(anchor.vector, lambda x, i: x * other.vector[i])), 0)::BIGINT AS score
    FROM usable anchor JOIN usable other ON anchor.vec_id <> other.vec_id
    WHERE anchor.vec_id % 50 = 0
),
positives AS (
    FROM scored WHERE same_label QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, positive.vec_id AS positive_id,
       row_number() OVER (PARTITION BY anchor_id, positive.vec_id ORDER BY other.score DESC, other.vec_id)::INT AS rank,
       other.vec_id AS negative_id, positive.score AS positive_score, other.score AS negative_score
FROM positives positive JOIN scored other USING (anchor_id)
WHERE NOT other.same_label AND 100 * other.score BETWEEN 50 * positive.score AND 95 * positive.score
QUALIFY rank <= 3
"""


TRAINING_TRIPLES = training_triples_sql("embeddings")

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id,
           unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(
           list_transform(
               range(32), lambda i: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, 5 * i + 1, 5))::INT + 1]
           ), ''
       ) AS payload_digest,
       if(page_id = first_id, 'response', 'revisit') AS record_type, nullif(first_id, page_id) AS refers_to
FROM payloads
"""
