-- read_calendar_csv: the calendar read back from CSV.
SELECT * FROM sale_calendar
