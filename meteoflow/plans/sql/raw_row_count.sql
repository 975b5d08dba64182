SELECT count(*) AS n FROM readings
