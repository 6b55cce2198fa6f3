WITH RECURSIVE
seeds AS (SELECT cano, max(CASE WHEN label = 1 THEN 1 ELSE 0 END)::DOUBLE AS seed FROM card_txns GROUP BY cano),
links AS (SELECT DISTINCT cano, mchno, seed FROM card_txns JOIN seeds USING (cano) WHERE mchno IS NOT NULL),
arcs AS (
    SELECT 'card' AS kind, cano AS node_key, 'merchant' AS to_kind, mchno AS to_key,
           0::DOUBLE AS own, 1::DOUBLE AS weight
    FROM links
    UNION ALL
    SELECT 'merchant', mchno, 'card', cano, seed / 2, 0.5 FROM links
),
risks (half_step, kind, node_key, neighbour_count, risk) AS (
    SELECT 0, 'card', cano, 0::BIGINT, seed FROM seeds
    UNION ALL
    SELECT half_step + 1, to_kind, to_key, count(*), avg(own + weight * risk)
    FROM risks JOIN arcs USING (kind, node_key)
    WHERE half_step < 20
    GROUP BY half_step, to_kind, to_key
)
SELECT kind, node_key, neighbour_count, risk FROM risks WHERE half_step >= 19
