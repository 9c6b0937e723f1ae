-- Each line of a valid order once, in its latest version.
-- depends_on: current_lines
SELECT * EXCLUDE (receipt_line_price) FROM current_lines
