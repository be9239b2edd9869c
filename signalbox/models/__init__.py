"""Models trained on the timetable and the realtime history."""
