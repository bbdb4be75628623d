WITH {{line_errors}}
SELECT * FROM line_errors
