"""CTEs shared by the ``*_SQL`` queries, written in DuckDB SQL and assuming default settings.

These reference queries specify each job's expected output and are not optimized for scale.
"""

SHARED_CTES_SQL = """
real_tags AS (
    SELECT DISTINCT user_id, tag_id FROM user_tags
    WHERE tag_id <> 10120000 AND user_id IS NOT NULL),
labeled AS (SELECT DISTINCT user_id FROM real_tags),
unlabeled AS (
    SELECT DISTINCT user_id FROM user_tags WHERE tag_id = 10120000 AND user_id IS NOT NULL),
active AS (SELECT user_id FROM user_degrees WHERE retweet_out_degree >= 3 AND like_out_degree >= 5),
camp_members AS (
    SELECT user_id, tag_id FROM user_memberships
    WHERE membership > CASE tag_id WHEN 7000000 THEN 0.2 WHEN 8000000 THEN 0.3 END),
engaged AS (SELECT DISTINCT user_id FROM camp_members SEMI JOIN active USING (user_id)),
cohorts AS (
    SELECT 'labeled' AS cohort, user_id FROM labeled
    UNION ALL SELECT 'unlabeled', user_id FROM unlabeled
    UNION ALL SELECT 'engaged', user_id FROM engaged),

raw_totals AS (
    SELECT user_id, word, sum(message_count)::BIGINT AS message_count
    FROM user_word_raw GROUP BY ALL),
complete_rows AS (
    SELECT *, coalesce(counted_at >= TIMESTAMP '2025-06-01', false) AS is_new FROM user_word_raw
    WHERE user_id IS NOT NULL AND word IS NOT NULL AND message_count IS NOT NULL),
totals AS (
    SELECT user_id, word, sum(message_count)::BIGINT AS message_count
    FROM complete_rows GROUP BY ALL),
old_totals AS (
    SELECT user_id, word, sum(message_count)::BIGINT AS message_count
    FROM complete_rows WHERE NOT is_new GROUP BY ALL),
used AS (SELECT * FROM totals WHERE message_count >= 5),
keyword_cells AS (SELECT * FROM used SEMI JOIN curated_keywords USING (word)),

training_cells AS (SELECT * FROM keyword_cells SEMI JOIN labeled USING (user_id)),
vocabulary AS (
    SELECT word, (row_number() OVER (ORDER BY word) - 1)::INT AS feature_index, count(*) AS n_users
    FROM training_cells GROUP BY word),
training_vectors AS (
    SELECT user_id, list(feature_index ORDER BY feature_index) AS indices,
           list(message_count ORDER BY feature_index) AS counts
    FROM training_cells JOIN vocabulary USING (word) GROUP BY user_id),
example_tag_rows AS (
    SELECT * FROM user_tags SEMI JOIN training_cells USING (user_id) WHERE tag_id <> 10120000),
tag_map AS (
    SELECT tag_id, (row_number() OVER (ORDER BY tag_id) - 1)::INT AS tag_index,
           count(DISTINCT user_id) AS n_users
    FROM example_tag_rows GROUP BY tag_id),
label_vectors AS (
    SELECT user_id, list(n ORDER BY tag_index) AS tag_rows,
           list(least(n, 1) ORDER BY tag_index) AS labels
    FROM (SELECT user_id, tag_index, count_if(given.tag_id = tag_map.tag_id)::INT AS n
          FROM example_tag_rows given, tag_map GROUP BY ALL)
    GROUP BY user_id),
splits AS (
    SELECT user_id, list(DISTINCT tag_id ORDER BY tag_id) AS tag_ids,
           if(row_number() OVER (ORDER BY md5('0:' || user_id)) <= round(0.8 * count(*) OVER ()),
              'train', 'test') AS split
    FROM example_tag_rows GROUP BY user_id),

model_cells AS (
    SELECT * FROM used JOIN (
        SELECT word, (row_number() OVER (ORDER BY word) - 1)::INT AS feature_index
        FROM model_keywords) USING (word)),
scoring_vectors AS (
    SELECT user_id, list(feature_index ORDER BY feature_index) AS indices,
           list(message_count ORDER BY feature_index) AS counts
    FROM model_cells SEMI JOIN unlabeled USING (user_id) GROUP BY user_id),
connections AS (
    SELECT layer, unit, bias, unnest(weights) AS weight, unnest(range(len(weights))) AS input
    FROM model_weights),
layer_1 AS (
    SELECT user_id, unit AS input, bias + sum(weight * message_count) AS value
    FROM model_cells JOIN connections ON connections.input = feature_index
    WHERE layer = 1 GROUP BY user_id, unit, bias),
layer_2 AS (
    SELECT user_id, unit AS input, bias + sum(weight * greatest(value, 0)) AS value
    FROM layer_1 JOIN connections USING (input) WHERE layer = 2 GROUP BY user_id, unit, bias),
layer_3 AS (
    SELECT user_id, unit AS tag_index, bias + sum(weight * greatest(value, 0)) AS logit
    FROM layer_2 JOIN connections USING (input) WHERE layer = 3 GROUP BY user_id, unit, bias),
scores AS (
    SELECT *, 1 / (1 + exp(least(-logit, 700))) AS score
    FROM layer_3 JOIN model_tags USING (tag_index)),
unlabeled_scores AS (SELECT * FROM scores SEMI JOIN unlabeled USING (user_id)),
labeled_scores AS (
    SELECT user_id, tag_id, score, coalesce(n, 0) AS tag_rows, n IS NOT NULL AS actual
    FROM scores SEMI JOIN labeled USING (user_id)
    LEFT JOIN (SELECT user_id, tag_id, count(*) AS n FROM user_tags GROUP BY ALL)
    USING (user_id, tag_id)),

word_sets AS (SELECT user_id, word FROM keyword_cells SEMI JOIN engaged USING (user_id)),
edges AS ({edges}),
neighbours AS (
    SELECT src AS user_id, dst AS neighbour_id, weight, sim FROM edges
    UNION ALL SELECT dst, src, weight, sim FROM edges),
pruned_edges AS (
    SELECT src, dst, sim FROM edges
    QUALIFY rank() OVER (ORDER BY sim DESC) - 1 <= count(*) OVER () // 5)
"""


def edges_sql(relation: str) -> str:
    """Return SQL for the Jaccard similarity edges of a ``(user_id, word)`` table or subquery."""
    with_sizes = (
        f"(SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM {relation})"
    )
    return f"""
        SELECT a.user_id AS src, b.user_id AS dst, count(*) AS weight, a.n AS n_src, b.n AS n_dst,
               count(*) / (a.n + b.n - count(*)) AS sim
        FROM {with_sizes} a JOIN {with_sizes} b ON a.word = b.word AND a.user_id < b.user_id
        GROUP BY a.user_id, b.user_id, a.n, b.n"""


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs to a query to form a complete SQL statement."""
    return f"WITH {SHARED_CTES_SQL.format(edges=edges_sql('word_sets'))} SELECT * FROM ({query})"
