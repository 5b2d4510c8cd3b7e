SELECT * EXCLUDE (is_new, dt) FROM visits
