-- Merge the delta for the last time, clean the plan names, and move the events before March into an archive.
CREATE TABLE staging.events_archive (LIKE staging.raw_events);

DELETE FROM staging.raw_events WHERE received_at IN (SELECT received_at FROM staging.raw_events_delta);
INSERT INTO staging.raw_events SELECT * FROM staging.raw_events_delta;

UPDATE staging.raw_events SET plan_name = NULL WHERE plan_name = 'None';

INSERT INTO staging.events_archive SELECT * FROM staging.raw_events WHERE received_at < TIMESTAMP_NTZ '2024-03-01';
DELETE FROM staging.raw_events WHERE received_at < TIMESTAMP_NTZ '2024-03-01';

DROP TABLE staging.raw_events_delta;
