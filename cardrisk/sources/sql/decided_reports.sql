-- Each report with a verdict, once.
SELECT DISTINCT * FROM label_reports WHERE label IN (0, 1)
