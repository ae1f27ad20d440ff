WITH l AS (
  SELECT DISTINCT load_id, load_number,
         coalesce(regexp_extract_all(required_endorsements, '[''"]([A-Za-z])[''"]', 1), []) AS codes
  FROM loads
),
d AS (
  SELECT DISTINCT driver_id,
         coalesce(regexp_extract_all(cdl_endorsements, '[''"]([A-Za-z])[''"]', 1), []) AS codes
  FROM drivers
)
SELECT l.load_id, l.load_number,
       (SELECT count(DISTINCT d.driver_id) FROM d
        WHERE list_contains(l.codes, 'H') AND list_contains(d.codes, 'H')) AS eligible_drivers
FROM l
WHERE list_contains(l.codes, 'H') OR list_contains(l.codes, 'X')
