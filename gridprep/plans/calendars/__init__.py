"""Stage, block and hourly calendars for each case."""
