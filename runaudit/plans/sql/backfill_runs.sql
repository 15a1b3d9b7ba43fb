SELECT * FROM backfills
