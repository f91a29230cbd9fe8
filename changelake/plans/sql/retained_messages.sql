-- Messages inside their topic's retention at 2026-10-25 UTC.
SELECT key, value, topic, "partition", "offset", "timestamp"
FROM change_events
WHERE epoch_ms("timestamp") >= epoch_ms(TIMESTAMPTZ '2026-10-25 00:00:00+00')
      - CASE WHEN topic = 'shopsrc.errors' THEN 2592000000 ELSE 604800000 END
