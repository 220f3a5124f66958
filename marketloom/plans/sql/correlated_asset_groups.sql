-- uses: alike_pairs
WITH RECURSIVE links(asset_id, other) AS (
    SELECT asset_a, asset_b FROM alike_pairs UNION ALL SELECT asset_b, asset_a FROM alike_pairs
), reached(asset_id, member) AS (
    SELECT DISTINCT asset_id, asset_id FROM profiles
    UNION
    SELECT r.asset_id, l.other FROM reached r JOIN links l ON l.asset_id = r.member
)
SELECT asset_id, min(member) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM links l WHERE l.asset_id = r.asset_id) AS link_count
FROM reached r GROUP BY asset_id
