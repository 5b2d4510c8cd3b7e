-- The days of the calendar on which each device entered the app.
SELECT DISTINCT mid, day FROM entry_views JOIN calendar ON dt = CAST(day AS VARCHAR)
