-- Groups of flights linked by stand conflicts, by following every chain to its end.
WITH RECURSIVE claims AS (
    SELECT u.airport_icao, u.gufi AS a, u.associated_gate_conflict_gufi AS b
    FROM undelayed_times u
    SEMI JOIN undelayed_times o
      ON o.airport_icao = u.airport_icao AND o.gufi = u.associated_gate_conflict_gufi
    WHERE b <> '' AND b <> a
), links AS (
    SELECT airport_icao, a, b FROM claims UNION SELECT airport_icao, b, a FROM claims
), reached AS (
    SELECT airport_icao, a AS gufi, a AS other FROM links
    UNION
    SELECT r.airport_icao, gufi, b
    FROM reached r
    JOIN links l ON l.airport_icao = r.airport_icao AND a = other
)
SELECT airport_icao, gufi, min(other) AS group_gufi, count(*) AS group_size, direct_conflicts
FROM reached
JOIN (SELECT airport_icao, a AS gufi, count(DISTINCT b) AS direct_conflicts FROM links GROUP BY ALL)
    USING (airport_icao, gufi)
GROUP BY ALL
