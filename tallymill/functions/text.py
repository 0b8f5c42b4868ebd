"""Word tokenization.

Text is split on every separator, so consecutive, leading and trailing separators produce empty
words. There is no case folding or trimming: joining the words reconstructs the text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_line_into_words(line: Column | str) -> Column:
    """Split a line on spaces into an array of words."""
    return F.split(line, " ")


def split_text_into_words(text: Column | str) -> Column:
    """Split text on spaces and newlines into an array of words, preserving order."""
    return split_line_into_words(F.replace(text, F.lit("\n"), F.lit(" ")))
