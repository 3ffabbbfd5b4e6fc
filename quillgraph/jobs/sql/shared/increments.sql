shares AS (SELECT *, count(*) OVER (PARTITION BY scope, src_id) AS fan FROM links),
increments AS (
    SELECT scope, author_id, 0.15::DOUBLE AS increment FROM members
    UNION ALL
    SELECT i.scope, s.dst_id, sum(0.85 * i.increment / s.fan)
    FROM increments i
    JOIN shares s ON s.scope = i.scope AND s.src_id = i.author_id
    WHERE i.increment > 0.0001
    GROUP BY ALL
),
ranks AS (
    SELECT scope, author_id, sum(increment) / avg(sum(increment)) OVER (PARTITION BY scope) AS pagerank
    FROM increments
    GROUP BY scope, author_id
)
