WITH RECURSIVE entries AS (
    SELECT DISTINCT race_id, steam_id
    FROM race_entrants JOIN races USING (race_id) WHERE steam_id IS NOT NULL AND NOT hotlapping
), linked AS (
    SELECT a.steam_id AS player, b.steam_id AS other
    FROM entries a
    JOIN entries b ON b.race_id = a.race_id AND b.steam_id <> a.steam_id
    GROUP BY ALL
    HAVING count(*) >= 3
), reachable(steam_id, other) AS (
    SELECT steam_id, steam_id FROM entries
    UNION
    SELECT r.steam_id, l.other FROM reachable r JOIN linked l ON l.player = r.other
)
SELECT steam_id, min(other) AS community_id, count(*) OVER (PARTITION BY min(other)) AS community_size,
    (SELECT count(*) FROM linked WHERE player = steam_id) AS links
FROM reachable
GROUP BY steam_id
