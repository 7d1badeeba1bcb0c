WITH
-- include sources._class_rows
SELECT * EXCLUDE (line_no) FROM class_rows
