-- Three passes of integer k-means with 16 centroids, measuring every vector against all of them.
WITH RECURSIVE sound AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector,
           64 * sqrt(list_sum([x * x FOR x IN vector])) <= 1.5e9 AS fits
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
),
points AS MATERIALIZED (
    SELECT row_number() OVER () AS place, vec_id, [floor(64 * x)::BIGINT FOR x IN vector] AS point
    FROM sound
    WHERE fits
),
centroids AS (
    SELECT 0 AS pass,
           row_number() OVER (ORDER BY sha256('1:' || vec_id) NULLS LAST, point) - 1 AS cluster,
           point AS centroid
    FROM points
    QUALIFY cluster < 16
    UNION ALL
    SELECT pass + 1, cluster, coalesce(moved, centroid)
    FROM centroids
    LEFT JOIN (
        SELECT cluster, list(((total - (total % n + n) % n) // n)::BIGINT ORDER BY axis) AS moved
        FROM (
            SELECT cluster, axis, sum(point[axis]) AS total, count(*) AS n
            FROM (
                SELECT point, cluster,
                       list_sum([(point[i] - x) * (point[i] - x) FOR x, i IN centroid]) AS distance
                FROM points, centroids
                QUALIFY row_number() OVER (PARTITION BY place ORDER BY distance, cluster) = 1
            ), range(1, 65) AS axes(axis)
            GROUP BY cluster, axis
        )
        GROUP BY cluster
    ) USING (cluster)
    WHERE pass < 3
),
members AS (
    SELECT vec_id, cluster, centroid,
           list_sum([(point[i] - x) * (point[i] - x) FOR x, i IN centroid]) AS distance
    FROM points, centroids
    WHERE pass = 3
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY distance, cluster) = 1
    UNION ALL
    SELECT vec_id, NULL, NULL, NULL FROM sound WHERE NOT fits
)
SELECT vec_id, cluster::INTEGER AS cluster, distance::BIGINT AS distance,
       try_cast(sum(distance) OVER (PARTITION BY cluster) AS BIGINT) AS cluster_inertia,
       try_cast(sum(distance) OVER () AS BIGINT) AS inertia,
       sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM members
