SELECT DISTINCT * FROM takings_reports WHERE shown_at IS NOT NULL AND takings IS NOT NULL
