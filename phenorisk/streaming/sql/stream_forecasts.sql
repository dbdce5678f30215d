-- However the replies are batched, the stream ends where the daily load does.
SELECT * FROM $forecast_ingest
