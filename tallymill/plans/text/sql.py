"""DuckDB SQL equivalents of the text queries."""

SPLIT_TEXT = "SELECT line_id, string_split(value, ' ') AS words FROM text_lines"

EXPLODE_ARRAY = (
    "SELECT line_id, unnest(string_split(value, ' ')) AS word FROM text_lines"
)

WORD_FREQUENCY_RANK = """
WITH lines AS (SELECT unnest(string_split(text, chr(10))) AS line FROM documents),
words AS (SELECT unnest(string_split(line, ' ')) AS word FROM lines)
SELECT word, count(*) AS count, rank() OVER (ORDER BY count(*) DESC) AS word_rank
FROM words GROUP BY word
"""
