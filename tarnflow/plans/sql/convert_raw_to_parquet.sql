SELECT * EXCLUDE (object_key, line_no) FROM cleaned
