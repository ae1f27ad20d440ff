WITH f AS (
  SELECT * FROM fleet_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY enqueued_at) = 1
),
c AS (
  SELECT event_id, body,
         CASE lower(trim(event_type))
           WHEN 'telemetryevent' THEN 'TelemetryEvent'
           WHEN 'enginefaultevent' THEN 'EngineFaultEvent'
           WHEN 'geofenceevent' THEN 'GeofenceEvent'
           WHEN 'hosstatuschangeevent' THEN 'HOSStatusChangeEvent'
           WHEN 'loadstatusevent' THEN 'LoadStatusEvent'
           ELSE trim(event_type) END AS event_type
  FROM f
),
s AS (
  SELECT *, CASE event_type
              WHEN 'TelemetryEvent' THEN 'truck_id' WHEN 'EngineFaultEvent' THEN 'truck_id'
              WHEN 'GeofenceEvent' THEN 'truck_id' WHEN 'HOSStatusChangeEvent' THEN 'driver_id'
              WHEN 'LoadStatusEvent' THEN 'load_id' END AS subject
  FROM c
)
SELECT event_type,
       CASE WHEN subject IS NOT NULL AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
                 AND json_extract_string(body, '$.' || subject) IS NOT NULL
            THEN 'accepted' ELSE 'rejected' END AS outcome,
       count(*) AS events
FROM s GROUP BY ALL
